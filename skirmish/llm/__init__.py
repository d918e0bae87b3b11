"""Preparing text corpora for language-model training.

Each module holds one job over a table of documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) or pages, as a general function on DataFrames, and a query that
applies it to a folder of tables.
"""
