"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents, pages or benchmark
items; ``queries`` applies them to a folder of tables.
"""
