"""Operators for preparing text corpora: extraction, deduplication, filtering and encoding.

Every operator takes a DataFrame and the names of the columns it reads, ignores all other
columns, and returns a new DataFrame. :mod:`kestrel.llm.queries` applies each of them to the
text tables of a data folder.
"""
