"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, further
columns allowed) and returns a DataFrame; ``queries`` applies each of them to
the ``documents`` table with production settings.
"""
