"""Prepare web pages and documents as training data for language models.

The operators take and return DataFrames; :mod:`staymart.llm.queries` applies each to a directory of tables.
Nothing else in the library depends on this package.
"""
