"""Operators that prepare document collections for training language models.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them to a folder of tables.  Nothing outside this package imports it.
"""
