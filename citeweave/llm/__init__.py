"""Operators that prepare a corpus of documents for training language models.

Nothing else in the library depends on this package. `jobs` applies each operator to a data folder.
"""
