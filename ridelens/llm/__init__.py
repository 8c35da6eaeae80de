"""Preparation of text corpora for language-model training.

Duplicate removal (repeated passages, near-duplicate documents), quality and
toxicity scoring, main-text extraction from web pages, tokenization, source mixing
and exact vector search. Each module holds one operation as functions of
DataFrames; `jobs` reads a data folder and applies them. Nothing outside this
subpackage imports it.
"""
