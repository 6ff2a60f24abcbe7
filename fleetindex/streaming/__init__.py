"""Incremental versions of the catalogue's products with Structured Streaming.

Each function reads a folder of Parquet files as a stream, keeps its progress
in a checkpoint folder, and can be stopped and restarted at any point without
losing or repeating rows. ``run_available`` drives a query over everything
that has arrived so far and returns when it is processed.
"""
