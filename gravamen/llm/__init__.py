"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library depends on this package. See ``README.md`` in this directory.
"""
