"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and sharding.

A *documents* table has the columns ``doc_id`` (long) and ``text`` (string), and may have others. Every operator
treats null text as an empty string. Nothing else in the library depends on this subpackage.
"""
