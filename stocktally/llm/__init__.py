"""Preparation of text corpora, web pages and embeddings for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to whole
tables with production parameters. Nothing else in the library imports this
subpackage.
"""
