"""Operators that prepare web text for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder
of tables. Nothing outside this package imports it.
"""
