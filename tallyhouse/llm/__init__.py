"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

All operators take documents with an integer ``doc_id`` and a ``text`` column, and handle edge
cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the text that sorts last.
- Other columns are ignored, regardless of their names.
- Texts are never truncated. Empty input produces empty output with the usual schema.

Nothing else in the library depends on this package.
"""
