"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to a folder of tables. The operators are independent of the rest
of the library, which never imports this package.
"""
