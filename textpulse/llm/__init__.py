"""Preparing text for language-model training: cleaning, de-duplication, mixing, scoring, packing.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the
tables of a data folder.
"""
