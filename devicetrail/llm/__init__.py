"""Text corpus preparation for language model training: deduplication, filtering, scoring, packing.

Every operator takes documents with ``doc_id`` and ``text`` columns and handles edge cases the
same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null ``doc_id`` are ignored, since they cannot be identified in the output.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Other columns are never read, so their names and null values have no effect.
- Empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""
