"""Operators for preparing language-model training data.

Each module holds one operator that takes DataFrames and column names:
toxicity scoring, nearest-neighbour and exact top-k search, token counting,
source mixing, main-text extraction, language-model scoring, personal-data
tagging, byte-level BPE, SentencePiece, near-duplicate groups, prefix tries of
conversations and their repair.  ``encore.llm.queries`` runs them over the tables of
a data folder.
"""
