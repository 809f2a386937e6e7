"""Preparation of text and vectors for training language models, as Spark jobs.

Each module holds one operator over a DataFrame; ``queries`` applies them to a folder of
tables.  Nothing else in the library depends on this package.
"""
