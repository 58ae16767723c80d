"""Operators that turn a table of documents into language-model training data.

Nothing outside this package imports it. Each module holds one operator on
DataFrames; ``jobs`` applies them to the ``documents`` and ``pages`` tables.
"""
