"""Corpus preparation for language-model training: filter, de-duplicate, mix, pack, search.

Each module holds one operator that takes DataFrames and returns a DataFrame;
`queries` applies them with production parameters to a folder of tables.
"""
