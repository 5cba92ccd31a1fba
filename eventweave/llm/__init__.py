"""Preparation of text corpora for language-model training, on Spark DataFrames.

Every operator takes a DataFrame of documents (by default with columns ``doc_id`` and
``text``) and returns DataFrames. Nothing outside this subpackage depends on it.
"""
