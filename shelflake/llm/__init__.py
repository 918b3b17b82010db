"""Text corpus preparation for language model training: extraction, filtering, deduplication and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string. Texts are never truncated.
- An empty input produces an empty result with the usual schema.
- Rows with the same ``doc_id`` and ``text`` are duplicates of one document and get identical results.
- Other columns are ignored, regardless of their names and values. An operator that adds columns to its input
  overwrites existing columns with the same names.
"""
