"""Preparing text for language-model training: duplicates, leaks, secrets,
quality, toxicity, scoring, tokenising and vector search.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of Parquet tables.  ``text`` has the shared word and shingle hashing.
"""
