"""Building blocks of the corpus operators: the joins they share, and the array routines that run inside tasks."""
