"""Operators for preparing text corpora and embeddings for language-model training.

Nothing else in the library imports this package.  Every operator takes a DataFrame and keeps its
other columns out of the way by reading only the ones it names; the jobs in ``queries`` apply them
to whole tables.
"""
