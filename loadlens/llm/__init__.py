"""Operators for preparing text corpora that language models train on.

Each module holds one operator that takes and returns DataFrames; the jobs in
``queries`` apply them to the tables of a dataset folder.
"""
