"""Preparation of text corpora for language-model training.

Operators add columns to a table or return a new one; a column of the same name
is replaced. Names that begin with an underscore are reserved for their work.
"""
