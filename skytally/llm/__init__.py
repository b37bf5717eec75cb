"""LLM training data preparation: filtering, deduplication, scanning, tokenization and packing.

This package is separate from the air-transport jobs, which never import it. Operators take a
DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise, null text is
treated as empty, each input row produces one output row, and empty input produces an empty result.
"""
