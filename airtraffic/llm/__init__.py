"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (doc_id, text, lang, source)
or web pages, and beside it the query that applies the operator to a stored table.
"""
