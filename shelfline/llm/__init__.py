"""Preparation of training text: quality, toxicity, duplicates, tokens, packing, pages and vectors.

Each operator takes DataFrames and column names and keeps every input row unless its
docstring says otherwise. :mod:`shelfline.llm.jobs` applies the operators to a folder of
Parquet tables.
"""
