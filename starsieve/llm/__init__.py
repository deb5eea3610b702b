"""LLM training data preparation: cleaning, deduplication, tokenization and archiving.

Operators are functions over DataFrames. Each reads only the columns it specifies, so extra columns
never interfere, regardless of their names. Token ids are always stored as binary values of
little-endian unsigned 32-bit integers, which ``numpy.frombuffer(ids, "<u4")`` reads zero-copy.

Nothing else in the library depends on this package.
"""
