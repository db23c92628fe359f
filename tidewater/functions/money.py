"""Money helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def truncate_cents(col) -> Column:
    """Dollars to whole cents: multiply by 100 in double precision, truncate toward zero.

    A product just below a whole number loses a cent (19.99 gives 1998), the
    same as an integer cast of the product.  Amounts beyond the int range are null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(100.0)).try_cast("int")
