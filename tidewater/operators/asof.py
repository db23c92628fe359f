"""As-of joins: for each row, the latest row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

SPAN = 86_400


def join_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], at: str, prefer: Sequence[str] = (),
                name: str = "latest", span: float = SPAN) -> DataFrame:
    """Add to ``left`` the row of ``right`` with equal ``keys`` and the greatest ``at`` not after its own.

    The row comes as the struct ``name`` of ``right``'s other columns and
    ``at``, null if there is none.  Among rows of one time the greatest
    ``prefer`` columns win, then the greatest others.  A null key or time on
    either side matches nothing.

    Both sides meet in one running maximum within a key and ``span`` of time
    (a day, if ``at`` is in seconds).  What earlier spans leave is carried over
    from one row per span, so a key with very many rows fills no single task.
    """
    keys = list(keys)
    rest = [c for c in right.columns if c not in (*keys, at, *prefer)]
    row = F.struct(at, *prefer, *rest)
    known = right.where(F.col(at).isNotNull()).select(*keys, F.col(at).alias("_at"), F.lit(0).alias("_side"), row.alias("_row"))
    asked = left.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_left"))
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("_span", F.floor(F.col("_at") / span))
    usable = F.col("_at").isNotNull()
    for k in keys:
        usable = usable & F.col(k).isNotNull()
    group = [*keys, "_span"]
    within = F.max("_row").over(Window.partitionBy(*group).orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, 0))
    spans = both.where(usable).groupBy(*group).agg(F.max("_row").alias("_row")).select(*group, F.max("_row").over(
        Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    found = both.where(usable).withColumn("_within", within).where("_side = 1").join(spans, group).select(
        "_left", F.coalesce("_within", "_carried").alias(name))
    lost = both.where(~usable & (F.col("_side") == 1)).select("_left", F.lit(None).cast(found.schema[name].dataType).alias(name))
    return found.unionByName(lost).select("_left.*", name)
