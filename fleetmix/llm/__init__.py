"""Corpus preparation for language model training: cleaning, deduplication, mixing and packing.

Every operator is a function over DataFrames. Documents have an integer `doc_id` and a `text`
column. An operator that adds columns overwrites input columns of the same name and ignores all
others. The rest of the library does not depend on this package.
"""
