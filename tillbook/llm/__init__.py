"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.
"""
