"""Preparation of text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
other columns) and returns a DataFrame; ``queries.py`` applies them with
production parameters to the tables of a folder.
"""
