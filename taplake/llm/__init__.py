"""Operators that turn a raw text corpus into training data for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``
columns. Nothing else in the library depends on this package.
"""
