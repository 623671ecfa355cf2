"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, vectors or web pages;
``jobs`` applies each of them to the tables of a folder.  Nothing else in the
library imports this package.
"""
