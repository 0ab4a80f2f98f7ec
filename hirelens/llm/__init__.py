"""Corpus preparation for language model training: filtering, deduplication, metrics and packing.

A corpus is a table with an integer ``doc_id`` column and a ``text`` column. Operators read only the
columns they reference, so extra columns with any name are allowed. Nothing else in the library
depends on this package.
"""
