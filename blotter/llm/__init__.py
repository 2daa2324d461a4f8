"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` applies them to the
tables of a folder. Nothing else in the library imports this package.
"""
