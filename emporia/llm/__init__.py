"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents or pages and returns one; the
modules ``queries`` and ``corpus_pipeline`` apply them to stored tables.
"""
