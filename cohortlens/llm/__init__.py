"""Operators that turn a raw text corpus into training data for language models.

The operators take a DataFrame with ``doc_id`` and ``text`` columns. Rows that share an id are
duplicates of the same document. Nothing else in the library depends on this package.
"""
