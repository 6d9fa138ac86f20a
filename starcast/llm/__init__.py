"""Corpus preparation for language model training: filtering, deduplication, redaction, tokenization and search.

Operators take DataFrames of documents and return DataFrames. ``queries`` applies each operator to a data directory.
Nothing else in Starcast depends on this subpackage.
"""
