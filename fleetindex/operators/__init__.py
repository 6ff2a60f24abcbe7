"""DataFrame operators that Spark has no single built-in for.

Each is a composition of joins, aggregates and windows, written so that no
single key, device or time range has to fit in one task.
"""
