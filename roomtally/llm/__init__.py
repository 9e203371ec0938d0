"""Prepare language model training data from a text corpus.

Each operator module transforms input DataFrames into one output DataFrame, and ``queries`` applies
them to the tables in a data directory. Nothing else in the library depends on this package.
"""
