"""Profiling, deduplication and key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def profile_nulls(df: DataFrame) -> DataFrame:
    """Total, non-null and null counts for every column, one row per column.

    One pass over the data: a single global aggregate of ``count(c)`` per
    column (partial counts per task, one tiny final merge), then the result
    row is unpivoted into one row per column.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"__nn_{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__nn_{i}").alias("non_null"))
        for i, c in enumerate(cols)]))
    return (wide.select(F.col("__total").alias("total_rows"), stacked.alias("p"))
            .select(F.col("p.column_name").alias("column_name"),
                    F.col("total_rows"),
                    F.col("p.non_null").alias("non_null"),
                    (F.col("total_rows") - F.col("p.non_null")).alias("nulls")))


def dedup_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole, arbitrary row per key; null keys form one group."""
    return df.dropDuplicates(list(keys))


def dedup_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The whole row with the greatest ``order_by`` values per key.

    Nulls in the ordering columns rank below every value; null keys form one
    group.  Exact ties resolve to the greatest remaining columns, so the
    result is deterministic.  Planned as ``max(struct)`` per key, which
    combines partially inside each task before the shuffle.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    named = {c: F.col(f"__best.o{i}") for i, c in enumerate(order_by)}
    named.update({c: F.col(f"__best.r{i}") for i, c in enumerate(rest)})
    return best.select(*[F.col(c) if c in keys else named[c].alias(c) for c in df.columns])


def keep_latest_ties(df: DataFrame, key: str, order_col: Column | str) -> DataFrame:
    """All rows at each key's greatest ordering value, ties and repeats kept.

    Rows with a null key are dropped.  The per-key maximum is a small
    aggregate (partial per task), joined back on the key; adaptive execution
    broadcasts it when its runtime size allows and splits skewed partitions
    otherwise.
    """
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    tagged = df.where(F.col(key).isNotNull()).withColumn("__ord", order)
    latest = tagged.groupBy(key).agg(F.max("__ord").alias("__max"))
    return (tagged.join(latest, key)
            .where(F.col("__ord") == F.col("__max"))
            .select(*df.columns))


def repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values held by more than one row, with their row counts.

    An empty result means the key is unique.  Null key values count as one
    value.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def dependency_violations(df: DataFrame, determinant: str, dependent: str,
                          count_name: str = "names") -> DataFrame:
    """Values of ``determinant`` that go with more than one distinct non-null ``dependent``.

    Counted as a two-level aggregate (distinct pairs, then pairs per key), so
    each level combines partially before its shuffle.
    """
    pairs = (df.where(F.col(determinant).isNotNull() & F.col(dependent).isNotNull())
             .select(determinant, dependent).distinct())
    return (pairs.groupBy(determinant).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def absent_keys(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                name: str = "key") -> DataFrame:
    """Distinct non-null keys of ``left`` that match no row of ``right`` (anti join)."""
    lk = left.select(left_key.alias(name)).where(F.col(name).isNotNull()).distinct()
    rk = right.select(right_key.alias(name)).where(F.col(name).isNotNull()).distinct()
    return lk.join(rk, name, "left_anti")


def drop_invalid(df: DataFrame, required: Sequence[str],
                 placeholders: Sequence[str] = ("",)) -> DataFrame:
    """Rows whose required columns are all non-null and not placeholder text."""
    present = df.na.drop(how="any", subset=list(required))
    cond = F.lit(True)
    for c in required:
        cond = cond & ~F.col(c).isin(*placeholders)
    return present.where(cond)


def close_texts(df: DataFrame, text: str) -> DataFrame:
    """Pairs (``a``, ``b``, ``edits``) of the distinct values of ``text`` that are at most one edit apart.

    An edit inserts, removes or replaces one character.  Two such values become
    equal when one character or none is taken out of each, so only values that
    share such a form are compared.  Both orders of a pair are listed, and each
    value with itself (0 edits); null and empty values are left out.
    """
    values = df.select(F.col(text).alias("a")).where("a != ''").distinct()
    shorter = F.transform(F.sequence(F.lit(1), F.length("a")), lambda i: F.concat(
        F.substring(F.col("a"), F.lit(1), i - 1), F.substring(F.col("a"), i + 1, F.length("a"))))
    forms = values.select("a", F.explode(F.array_distinct(F.array_append(shorter, F.col("a")))).alias("form"))
    pairs = forms.join(forms.withColumnRenamed("a", "b"), "form").select("a", "b").distinct()
    return pairs.withColumn("edits", F.levenshtein("a", "b", 1)).where("edits >= 0")
