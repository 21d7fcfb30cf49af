"""Preparing text corpora for language-model training: language
identification, exact and near de-duplication, repeated passages, benchmark
decontamination, secret scans, page extraction, URL filters and source mixing.

Operators take and return DataFrames; ``queries`` applies them to whole
tables.  Nothing outside this package imports it.
"""
