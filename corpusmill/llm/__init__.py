"""Operators that turn a raw document corpus into training data for language models.

Each module holds one operator over DataFrames; ``jobs`` runs them over the
tables of a folder.
"""
