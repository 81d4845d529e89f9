"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own docstring; ``jobs`` runs them over a
folder of Parquet tables.  Nothing outside this subpackage imports it.
"""
