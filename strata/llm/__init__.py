"""Operators that prepare text, pages and vectors for training language models.

Every module holds one operator and the job that applies it to its tables. Nothing
else in the library imports this subpackage.
"""
