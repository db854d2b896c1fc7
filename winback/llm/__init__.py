"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator on a table of documents and a function that runs
it over a folder of tables.  Nothing else in the library imports this package.
"""
