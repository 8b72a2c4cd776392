"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``)
or of vectors, with its general interface, and the ready-made job that applies
it to a whole input folder.
"""
