"""Epoch conversions and UTC calendar parts, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros_to_ts(col) -> Column:
    """Epoch microseconds (BIGINT) to a TIMESTAMP instant."""
    return F.timestamp_micros(_c(col))


def epoch_seconds_to_ts(col, truncate: bool = False) -> Column:
    """Epoch seconds (number, possibly fractional) to a TIMESTAMP instant.

    With ``truncate`` the fraction is dropped toward negative infinity, which
    gives whole seconds; otherwise it is kept to the microsecond.
    """
    c = _c(col).cast("double")
    if truncate:
        return F.timestamp_seconds(F.floor(c))
    return F.timestamp_micros(F.round(c * 1_000_000).cast("long"))


def utc_date_from_micros(col) -> Column:
    """UTC calendar date of an epoch-microsecond value."""
    return F.date_from_unix_date(F.floor(_c(col) / MICROS_PER_DAY).cast("int"))


def utc_date_of_seconds(col) -> Column:
    """UTC calendar date of an epoch-second value (number or numeric text)."""
    return F.date_from_unix_date(F.floor(_c(col).cast("double") / SECONDS_PER_DAY).cast("int"))


def utc_date_of_ts(col) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    return utc_date_from_micros(F.unix_micros(_c(col)))


def utc_format(col, pattern: str) -> Column:
    """Format a TIMESTAMP instant as UTC wall-clock text with a datetime pattern.

    The CSV writer is the one formatter that takes a zone of its own;
    ``date_format`` would shift hours that the session's zone skips.
    """
    text = F.to_csv(F.struct(_c(col)), {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\u0001"})
    return F.when(_c(col).isNotNull(), text)


def window_end_seconds(col, length_seconds: int) -> Column:
    """End of the epoch-aligned tumbling window holding an epoch-second value."""
    c = _c(col).cast("double")
    return F.timestamp_seconds((F.floor(c / length_seconds) + 1) * length_seconds)
