"""Operators that turn a table of documents into training data for language models.

Unless documented otherwise, every operator takes a DataFrame with an integer ``doc_id`` and a string
``text`` and handles edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- Duplicate rows and duplicate or null IDs are allowed. Each input row gets its own result.
- Other columns pass through regardless of name, except that an output column overwrites one of the same name.
- Empty input produces an empty result with the usual schema.
"""
