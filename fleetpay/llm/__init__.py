"""Preparing text corpora for training language models.

One module per operation: each takes DataFrames and returns DataFrames. ``queries`` applies them to
a folder of tables.
"""
