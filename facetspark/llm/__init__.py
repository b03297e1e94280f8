"""Operators that prepare text corpora for training language models.

Each module holds one operator, a function from DataFrames to DataFrames, and
the job that applies it to a folder of tables.
"""
