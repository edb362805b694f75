"""Operators that prepare a text corpus for language-model training.

Each module holds one operator and the thin query that applies it to a tables folder. Nothing
outside this package imports it.
"""
