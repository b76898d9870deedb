"""Text preprocessing for language-model training: filtering, deduplication, mixing, packing and token storage.

All operators take a DataFrame of documents with `doc_id` (long) and `text`, and follow these conventions:

- Null text is treated as empty, and texts are processed in full regardless of length.
- Other columns are ignored, or passed through regardless of name when the operator returns documents.
- Empty input produces an empty result with the usual schema.
- `doc_id` may be null or duplicated; each operator's docstring describes how such rows are handled.
"""
