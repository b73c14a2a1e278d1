"""Operators that turn raw documents and web pages into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator returns one row
per input row, overwrites any columns with the same names as its output columns and passes the rest through.
"""
