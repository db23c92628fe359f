"""Typed reads of text fields that stay correct whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def utc_timestamp_text(col, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text as a UTC instant; unreadable text gives null.

    An explicit '+00:00' offset is appended before parsing so the session
    time zone never shifts the result.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit(fmt + " XXX"))
