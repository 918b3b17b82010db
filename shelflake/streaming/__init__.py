"""Structured Streaming jobs. Each processes the data that arrived since its last run and then stops.

Late data is never dropped, so no job uses a watermark. Aggregations with low-cardinality keys, or one key per product,
use Spark's state store. When the key space grows daily, the output table holds the state and each micro-batch reads
back only the dates it affects. Last prices are also stored in a table, so a regular window function can compare them.
"""
