"""Operators for preparing text corpora for language-model training.

``jobs`` has one function per operator that applies it to a folder of tables;
the other modules hold the operators themselves, which take and return
DataFrames.
"""
