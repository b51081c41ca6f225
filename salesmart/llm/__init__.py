"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns, and share these rules:

- Words are delimited by ASCII whitespace (space and U+0009 to U+000D).
- Null text is treated as empty. Texts are always read in full, regardless of length.
- ``doc_id`` may be null or duplicated; each operator documents how it handles these cases.
- Extra columns pass through regardless of their names, unless an output column with the same name
  overwrites them.
- Empty input produces an empty DataFrame with the usual schema.

Nothing else in the library depends on this package.
"""
