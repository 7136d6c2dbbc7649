"""Preparing a text corpus for training: licences, toxicity, quality, copies,
benchmark leaks, mixing and sharding.  Nothing outside this package uses it.

Every operator takes a DataFrame of documents and the names of its id and text
columns, reads only those, and returns one row per document (or per finding)
with columns of its own, so extra columns of the input never clash.
"""
