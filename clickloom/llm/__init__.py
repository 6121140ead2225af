"""Text corpus preparation for language model training: filtering, deduplication, scoring, archiving and mixing.

All operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as an empty string.
- Documents are keyed by id and text. Rows that match on both are treated as one document: each row gets the same
  result, and the document is counted once in corpus statistics. Null ids sort last.
- Other columns pass through unchanged, except that a result column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Texts are never split. Task memory scales with the longest text, not with the size of the table.
"""
