"""Operators that prepare text corpora and embeddings for language-model training.

Every operator takes DataFrames and returns DataFrames. Column names that start
with ``_llm_`` are reserved for working columns; any other extra column of an
input may have any name.
"""
