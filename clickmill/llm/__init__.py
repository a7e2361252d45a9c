"""Text preprocessing for language model training: filtering, deduplication, tokenization, scoring and sharding.

The operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Both are nullable,
and other columns may have any name. Nothing else in clickmill depends on this package.
"""
