"""Operators that turn a table of documents into training data for language models.

All operators read `doc_id` and `text` and, unless documented otherwise, handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are processed whole. Task memory scales with the longest text, not with partition size.
- An id identifies one document: rows that share an id are assumed to be duplicates.
- Other columns are never read, so their names can't collide with output columns.
- Empty input produces an empty result with the usual schema.
"""
