"""Restricted views: redaction, row filters and partial masks by group membership.

Stock Spark has no group-membership function, so the caller passes a
principal and a membership table (columns ``principal``, ``group``).  The
membership test is one tiny lookup; the result becomes a literal in the
plan, so the restricted view is an ordinary projection and filter.  These
views restrict what a dataset shows; they are not a security boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.functions import mask_keep_last


def membership_table(spark: SparkSession, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """A membership table from (principal, group) pairs."""
    return spark.createDataFrame(list(pairs), "principal string, `group` string")


def is_member(membership: DataFrame, principal: str, group: str) -> bool:
    """Whether ``principal`` belongs to ``group``."""
    hit = membership.where((F.col("principal") == principal) & (F.col("group") == group))
    return hit.limit(1).count() > 0


def redact(df: DataFrame, columns: Sequence[str], member: bool,
           value: str = "REDACTED") -> DataFrame:
    """Replace ``columns`` by ``value`` for members; others see the values as text."""
    out = []
    for c in df.columns:
        if c in columns:
            out.append((F.lit(value) if member else F.col(c).cast("string")).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def filter_rows(df: DataFrame, member: bool, predicate: Column) -> DataFrame:
    """Members see the rows passing ``predicate``; everyone else sees every row."""
    return df.where(F.coalesce(predicate, F.lit(False))) if member else df


def mask_column(df: DataFrame, column: str, member: bool, keep: int = 2) -> DataFrame:
    """For members, show ``column`` only by its last ``keep`` characters behind '*'s."""
    masked = mask_keep_last(F.col(column).cast("string"), keep) if member \
        else F.col(column).cast("string")
    return df.withColumn(column, masked)


def keyed_token(value: Column, secret: bytes) -> Column:
    """A token for ``value`` that nobody can compute or reverse without ``secret`` (HMAC-SHA-256, hexadecimal)."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    pad = lambda byte: F.lit(bytes(b ^ byte for b in key))
    inner = F.unhex(F.sha2(F.concat(pad(0x36), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(pad(0x5C), inner), 256)
