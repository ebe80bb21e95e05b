"""Preparing text, pages and vectors for training language models.

Every module holds one operation on DataFrames; :mod:`eventide.llm.queries`
applies each of them, with its production settings, to the landed tables.
"""
