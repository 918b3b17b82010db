"""Batch jobs that compose operators and persist their results. Every job is safe to rerun."""
