"""Preparation of text corpora for language-model training.

Each module holds one operator as plain functions on DataFrames; `queries`
applies them to the tables of a data folder.  Nothing outside this subpackage
depends on it.
"""
