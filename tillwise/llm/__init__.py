"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Each operator documents how it handles nulls, empty strings
and duplicate rows. All accept empty DataFrames and text of any length. Operators that add columns overwrite
input columns of the same name and preserve the rest.
"""
