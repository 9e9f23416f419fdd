"""Operators that turn a raw text corpus into training data for language models.

Whitening takes a table of vectors. All other operators take a table of documents with ``doc_id`` and ``text`` columns.
Each operator selects its required columns first, so extra columns are ignored and cannot cause name collisions. No
other part of the library imports this package.
"""
