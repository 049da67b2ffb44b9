"""LLM training data preparation: filtering, deduplication, mixing, tokenization and vector search.

Operators take DataFrames and select only the columns they need, so extra input columns never collide with
internal ones. Nothing else in the library depends on this package.
"""
