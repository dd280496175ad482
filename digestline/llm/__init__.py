"""Preparing text for language-model training: filtering, near-duplicates, secrets, tokens, packing.

Each module holds one operator that takes DataFrames and returns DataFrames;
``jobs`` applies them to the tables of a data folder. Nothing else in the
library imports this package.
"""
