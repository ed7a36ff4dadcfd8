"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns).  ``queries.py`` applies them to the tables of a
data folder.  Nothing outside this subpackage depends on it.
"""
