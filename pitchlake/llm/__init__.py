"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them
to a folder of tables. Nothing outside this package imports it.
"""
