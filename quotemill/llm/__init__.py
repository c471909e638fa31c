"""Preparing text for language-model training: quality, duplicates, contamination, tokens, packing.

Operators take a table of documents as a DataFrame and return DataFrames; the last function of
each module applies its operator to a folder of Parquet tables, with the parameters used in production.
"""
