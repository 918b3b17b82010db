"""Slow, row-by-row reference implementations for jobs whose results cannot be expressed in SQL.

They use the standard library's HTML, JSON and CSV parsers and share no code with the library under test.
"""
