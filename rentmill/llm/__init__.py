"""Operators that turn crawled text into training data for language models.

A *documents* table has at least ``doc_id`` (an integer) and ``text``. Operators read only their
documented columns, so additional columns can have any name. Filters preserve the input columns.
Nothing else in the library depends on this package.
"""
