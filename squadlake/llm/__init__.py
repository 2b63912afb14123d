"""Text corpus preparation for language model training: filtering, deduplication and encoding.

All operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these
conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Ids may be null or duplicated. Each input row produces its own output row, so identical rows
  produce identical results.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read by accident, whatever their names. Operators that filter or rewrite
  documents pass them through unchanged.
"""
