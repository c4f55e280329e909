"""Prepare text corpora for training language models.

Document operators read the `doc_id` and `text` columns and follow these conventions:

- Null text is treated as empty, and rows with a null `doc_id` are dropped.
- A `doc_id` identifies one document. Repeated rows get the same result and do not count as duplicates of each other.
- Other columns are never read, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
