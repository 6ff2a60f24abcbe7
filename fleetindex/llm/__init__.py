"""Preparing text for training language models: de-duplication, filters, mixing, tokens.

Every operator takes a DataFrame and the names of the columns it needs, reads
only those, and returns one row per document. A NULL text counts as empty.
"""
