"""Preparing text for language-model training: cleaning, deduplication, tokenizing and packing.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies each of
them to whole tables.
"""
