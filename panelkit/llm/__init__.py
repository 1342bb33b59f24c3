"""Operators for preparing language-model training data.

Each module holds one operator with a general interface over DataFrames,
and one job of (spark, folder) that applies it to a whole landed table.
"""
