"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

Operators read documents from the `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- null or duplicate `doc_id` values are passed through, and rows that match on both columns get the same result;
- other columns are never read, and are overwritten if they share a name with an output column;
- empty input produces an empty result with the usual schema.
"""
