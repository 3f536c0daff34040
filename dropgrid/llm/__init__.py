"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
`jobs` applies them to the `documents` table of a folder. Documents are rows
with `doc_id` and `text`; a null text counts as the empty text, and other
columns are ignored or passed through untouched, unless an operator says otherwise.
"""
