"""Operators that prepare a text corpus for training language models.

They take document tables with at least ``doc_id`` and ``text`` columns. Nothing else in the library
depends on this package.
"""
