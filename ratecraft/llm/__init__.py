"""Preparation of language-model training data: screening, deduplication, mixing, packing and search.

Nothing outside this package imports it.  ``queries`` holds one function of
``(spark, data_dir)`` per job; the other modules hold the operators, which take
and return DataFrames.
"""
