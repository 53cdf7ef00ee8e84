"""Text preprocessing for LLM training: filtering, deduplication, tokenization and search.

*Documents* are rows with ``doc_id`` and ``text`` columns. Every operator reads the full text,
treats null text as empty, returns an empty result for empty input, and either ignores extra
columns or passes them through. Output columns overwrite existing columns with the same name.
"""
