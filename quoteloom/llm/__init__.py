"""Corpus preparation for language model training: filtering, deduplication, redaction, archiving and packing.

Documents are DataFrames with an integer `doc_id` and a string `text`. Every operator selects only the columns it
needs, so extra input columns never collide with its internal ones. Null text is treated as an empty string.
"""
