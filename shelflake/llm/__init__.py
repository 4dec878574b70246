"""Operators that turn crawled pages and documents into a language model's training corpus.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite existing columns of the same name and preserve all others. Nothing else in the library
imports this package; see ``README.md`` in this directory for usage.
"""
