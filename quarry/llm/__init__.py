"""Preparing text corpora for training language models.

Each module holds one operator: a plain function over DataFrames of documents,
vectors or messages.  `queries` applies them to the tables of a data folder.
"""
