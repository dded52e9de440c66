"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the
ready-made jobs over a folder of tables. Nothing else in the package imports
this subpackage.
"""
