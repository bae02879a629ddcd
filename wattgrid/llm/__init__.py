"""Corpus preparation for language models: cleaning, deduplication, packing.

Each module is one operator over a DataFrame of documents or pages.  The
operators take column names as arguments, pass rows through Spark partitions
only, and keep intermediate tables in the session's shared work folder.
"""
