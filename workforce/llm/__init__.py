"""Operators that prepare text and embedding tables for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame,
and a ``*_job`` function that applies it to the tables below a root folder.
"""
