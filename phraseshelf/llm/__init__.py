"""Operators that prepare text for training language models.

Filtering: `rules`, `classifier`, `language`, `secret_scan`. Near-duplicate detection: `jaccard`,
`forest`. Tokenization and output: `bpe`, `packing`, `token_files`, `sharding`. `jobs` runs each
operator on its input table. Nothing else in the library depends on this package.
"""
