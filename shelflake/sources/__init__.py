"""Readers and writers for input tables, HTML pages, CSV drops, lake zones and stored tables."""
