"""Text as people type it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stripped(text: Column | str) -> Column:
    """``text`` without white space around it, tabs and line ends included."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\n\x0b\f\r"))
