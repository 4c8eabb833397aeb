"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame; the
functions of ``queries`` apply them to a folder of tables. Nothing else in the
library imports this subpackage.
"""
