"""String helpers with Python-compatible whitespace handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwarden.functions.patterns import PY_WS


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace (tabs and newlines included;
    Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(text, f"^{PY_WS}+|{PY_WS}+$", "")


def tokens(text: Column) -> Column:
    """Split on runs of whitespace, ignoring leading and trailing whitespace;
    an all-blank text gives an empty array."""
    s = strip(text)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, f"{PY_WS}+"))
