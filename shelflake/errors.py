"""Exceptions raised by Shelflake jobs."""


class ShelflakeError(Exception):
    """Base class for all library-specific errors."""


class InvalidRequestError(ShelflakeError, ValueError):
    """A job received an invalid brand, key, date or setting."""


class NoInputError(ShelflakeError):
    """The requested input does not exist or contains no records."""


class FactValidationError(ShelflakeError):
    """A daily fact partition failed validation. The message lists all failed checks."""


class EmbedderError(ShelflakeError):
    """An embedder exhausted its retries or did not return one valid vector per text."""


class ModelMismatchError(ShelflakeError):
    """Stored vectors differ in model or dimensionality from the vectors they would be compared with."""


class OutOfOrderError(ShelflakeError):
    """A streaming row arrived after a row that it should have preceded."""
