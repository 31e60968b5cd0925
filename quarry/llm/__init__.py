"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents or conversations and,
beside it, the job that applies the operator to a whole table.
"""
