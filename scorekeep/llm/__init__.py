"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
:mod:`scorekeep.llm.queries` applies them to a folder of corpus tables.
"""
