"""Preparation of text and vector corpora for training language models.

Each module holds one operator that takes and returns DataFrames.  Operators
select the columns they need by name, so further columns of the input never
clash with theirs.
"""
