"""Preparation of text corpora for language models: search, deduplication, decontamination, tokens and packing.

Every module holds one operator on DataFrames.  ``jobs`` applies each operator
to its table under a data root.
"""
