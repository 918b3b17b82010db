"""Business rules as ``Column -> Column`` expression builders. All expressions run natively in the JVM."""
