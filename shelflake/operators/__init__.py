"""``DataFrame -> DataFrame`` transforms. Writing to zones and tables is left to the jobs in ``plans``."""
