"""Changing table contents: update, delete, merge, schema checks and constraints.

Each operator maps DataFrames to the table's new contents as a DataFrame; a
separate write (see ``tidewater.sources.tables``) stores it.  Conditions use
SQL three-valued logic: a null condition is false for updates, deletes and
merge clauses, and a violation for constraints.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import AtomicType, StructType


class SchemaMismatch(ValueError):
    """A write whose columns do not fit the target schema."""


class ConstraintViolation(ValueError):
    """A write or constraint that breaks a table rule."""


class MergeConflict(ValueError):
    """Several source rows would change the same target row."""


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows where ``cond`` is true get ``assignments``; right-hand sides see the old row."""
    hit = _true(cond)
    return df.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
        else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, cond: Column | None = None) -> DataFrame:
    """Rows where ``cond`` is not true; no condition deletes every row."""
    if cond is None:
        return df.limit(0)
    return df.where(~_true(cond))


# ---------------------------------------------------------------- merge

Side = Callable[[str], Column]
Expr = Callable[[Side, Side], Column]


@dataclass
class WhenMatched:
    """A matched clause: ``update`` (``set`` None means all target columns) or ``delete``."""
    action: str = "update"
    condition: Expr | None = None
    set: Mapping[str, Expr] | None = None


@dataclass
class WhenNotMatched:
    """An insert clause for source rows with no target match (``values`` None: by name)."""
    condition: Expr | None = None
    values: Mapping[str, Expr] | None = field(default=None)


def _t(c: str) -> Column:
    return F.col(f"`__t_{c}`")


def _s(c: str) -> Column:
    return F.col(f"`__s_{c}`")


def _spread(df: DataFrame, on: Sequence[str]) -> Column:
    """0 for rows whose keys are all present; for others a number that deals them over all tasks."""
    plain = [f"`{f.name}`" for f in df.schema if isinstance(f.dataType, AtomicType)]
    return F.when(_all_present(on), F.lit(0).cast("long")).otherwise(F.xxhash64(*plain))


def merge(target: DataFrame, source: DataFrame, on: Sequence[str],
          matched: Sequence[WhenMatched] = (), not_matched: Sequence[WhenNotMatched] = (),
          check_conflicts: bool = True) -> DataFrame:
    """The target's contents after merging ``source`` on equal ``on`` columns.

    Clauses are tried in order and the first whose condition is true acts;
    a null condition is false and null keys never match.  Matched rows with
    no acting clause, and target rows without a match, stay as they are.
    Unmatched source rows are inserted by the first true insert clause, every
    copy.  Insert and update by name take the target's columns, so extra
    source columns are ignored.  Raises ``MergeConflict`` when several source
    rows match one target row.

    Planned as one full outer join on the keys and one projection.  Rows with
    a null key are spread by a hash of the row, as they match nothing.  Looking
    for conflicts reads both inputs once more: pass ``check_conflicts=False``
    when the source is known to have one row per key.
    """
    on = list(on)
    cols = target.columns
    if check_conflicts and matched:
        multi = (source.where(_all_present(on))
                 .groupBy(*on).count().where(F.col("count") > 1).select(*on))
        clash = multi.join(target.select(*on), on, "left_semi")
        if clash.limit(1).count() > 0:
            raise MergeConflict("several source rows match the same target row")
    t = target.select(*[F.col(f"`{c}`").alias(f"__t_{c}") for c in cols], F.lit(True).alias("__tin"),
                      _spread(target, on).alias("__t_spread"))
    s = source.select(*[F.col(f"`{c}`").alias(f"__s_{c}") for c in source.columns],
                      F.lit(True).alias("__sin"), _spread(source, on).alias("__s_spread"))
    cond = F.col("__t_spread") == F.col("__s_spread") if matched else None
    for k in on:
        eq = _t(k) == _s(k)
        cond = eq if cond is None else cond & eq
    if not matched:
        # Target rows can't change: keep them as they are and join only to find the sources to insert.
        known = target.select(*[F.col(f"`{k}`").alias(f"__t_{k}") for k in on]).distinct()
        s, t = s.join(known, cond, "left_anti"), t.where(F.lit(False))
    j = t.join(s, cond, "full_outer")
    tin = F.col("__tin").isNotNull()
    sin = F.col("__sin").isNotNull()

    # Action code: 0 keep target, 1.. matched clause index + 1, -1 drop, 100.. insert clause.
    act = F.when(tin & ~sin, F.lit(0))
    m_act = F.lit(0)
    for i in reversed(range(len(matched))):
        clause = matched[i]
        c = _true(clause.condition(_t, _s)) if clause.condition else F.lit(True)
        m_act = F.when(c, F.lit(i + 1)).otherwise(m_act)
    act = act.when(tin & sin, m_act)
    n_act = F.lit(-1)
    for i in reversed(range(len(not_matched))):
        clause = not_matched[i]
        c = _true(clause.condition(_t, _s)) if clause.condition else F.lit(True)
        n_act = F.when(c, F.lit(100 + i)).otherwise(n_act)
    act = act.otherwise(n_act)
    j = j.withColumn("__act", act)

    deletes = [i + 1 for i, m in enumerate(matched) if m.action == "delete"]
    out_cols = []
    for c in cols:
        e = F.when(F.col("__act") == 0, _t(c))
        for i, clause in enumerate(matched):
            if clause.action != "update":
                continue
            if clause.set is None:
                val = _s(c) if c in source.columns else _t(c)
            elif c in clause.set:
                val = clause.set[c](_t, _s)
            else:
                val = _t(c)
            e = e.when(F.col("__act") == i + 1, val)
        for i, clause in enumerate(not_matched):
            if clause.values is None:
                val = _s(c) if c in source.columns else F.lit(None)
            else:
                val = clause.values[c](_t, _s) if c in clause.values else F.lit(None)
            e = e.when(F.col("__act") == 100 + i, val)
        out_cols.append(e.cast(target.schema[c].dataType).alias(c))
    keep = (F.col("__act") >= 0) & ~F.col("__act").isin(*deletes) if deletes else F.col("__act") >= 0
    changed = j.where(keep).select(*out_cols)
    return changed if matched else target.unionByName(changed)


def insert_only(target: DataFrame, source: DataFrame, on: Sequence[str],
                condition: Column | None = None) -> DataFrame:
    """Source rows with no target match on ``on`` that pass ``condition``.

    This is the set to append; the existing rows are not rewritten.  Planned
    as an anti join against the target's distinct keys.
    """
    src = source.where(_true(condition)) if condition is not None else source
    keys = target.select(*on).where(_all_present(on))
    return src.join(keys.distinct(), list(on), "left_anti").select(*target.columns)


# ---------------------------------------------------------------- schemas

def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Check that ``df`` fits ``schema`` by column name and type, then order its columns.

    Raises ``SchemaMismatch`` on an extra column or a different type; a
    missing nullable column is added as null.
    """
    target = {f.name: f for f in schema.fields}
    extra = [c for c in df.columns if c not in target]
    if extra:
        raise SchemaMismatch(f"columns not in the target schema: {extra}")
    given = {f.name: f for f in df.schema.fields}
    wrong = [f"{n}: {given[n].dataType.simpleString()} != {target[n].dataType.simpleString()}"
             for n in given if given[n].dataType != target[n].dataType]
    if wrong:
        raise SchemaMismatch("type mismatch: " + "; ".join(wrong))
    return df.select(*[F.col(f"`{f.name}`") if f.name in given
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Give the first column the schema's first name and type, and so on; the incoming names play no part.

    Raises ``SchemaMismatch`` when the number of columns differs.  A value that
    doesn't fit its column's type fails the write.
    """
    if len(df.columns) != len(schema):
        raise SchemaMismatch(f"{len(df.columns)} columns for the {len(schema)} of the target")
    return df.toDF(*[f"_{i}" for i in range(len(schema))]).select(
        *[F.col(f"_{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])


def evolve(existing: StructType, df: DataFrame, allow: bool) -> StructType:
    """Target schema after appending ``df``: new columns are added only when ``allow``."""
    names = {f.name for f in existing.fields}
    new = [f for f in df.schema.fields if f.name not in names]
    if new and not allow:
        raise SchemaMismatch(f"new columns {[f.name for f in new]} need schema evolution")
    for f in df.schema.fields:
        if f.name in names and existing[f.name].dataType != f.dataType:
            raise SchemaMismatch(f"type of {f.name} differs")
    return StructType(list(existing.fields) + new)


# ---------------------------------------------------------------- generated columns, constraints

def with_generated(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Fill generated column ``name`` from ``expr``, rejecting supplied values that differ.

    When the column is absent it is computed.  When present, one aggregate
    counts rows whose value is not null-safe equal to ``expr``; any such row
    raises ``ConstraintViolation`` before anything is written.
    """
    if name not in df.columns:
        return df.withColumn(name, expr)
    bad = df.where(~F.col(name).eqNullSafe(expr)).limit(1).count()
    if bad:
        raise ConstraintViolation(f"supplied {name} differs from its generating expression")
    return df


def violation_counts(df: DataFrame, constraints: Mapping[str, Column]) -> DataFrame:
    """One row per named constraint with the number of rows that violate it.

    A null result is a violation.  All constraints are counted in one pass.
    """
    names = list(constraints)
    wide = df.agg(*[F.count_if(~_true(constraints[n])).alias(f"__v{i}")
                    for i, n in enumerate(names)])
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"__v{i}").alias("violations"))
                               for i, n in enumerate(names)]))
    return wide.select(rows.alias("r")).select("r.name", "r.violations")


def check_constraints(df: DataFrame, constraints: Mapping[str, Column]) -> None:
    """Raise ``ConstraintViolation`` if any row breaks any constraint."""
    if not constraints:
        return
    bad = F.lit(False)
    for c in constraints.values():
        bad = bad | ~_true(c)
    if df.where(bad).limit(1).count():
        broken = [r["name"] for r in violation_counts(df, constraints)
                  .where("violations > 0").collect()]
        raise ConstraintViolation(f"rows violate constraints: {broken}")
