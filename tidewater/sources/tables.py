"""Writing tables: append, overwrite, partition overwrite, replace, rules on write.

Tables are Parquet folders, optionally registered in the session catalog.
Every check that can refuse a write runs before the write starts, so a
refused write leaves no files behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidewater import fs
from tidewater.operators import mutate
from tidewater.session import new_work_dir


def write(df: DataFrame, path: str, mode: str = "overwrite",
          partition_by: Sequence[str] = (), fmt: str = "parquet", **options) -> None:
    """Write ``df`` as a table folder; ``mode`` is Spark's save mode."""
    if partition_by:  # one partition value's rows meet in few, evenly sized files
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Append rows as new files; existing files are not rewritten and a rerun appends again."""
    write(df, path, "append", fmt=fmt, **options)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; every other partition is left untouched."""
    write(df, path, partition_by=partition_by, partitionOverwriteMode="dynamic")


def read_merged(spark: SparkSession, path: str, partition_by: str) -> DataFrame:
    """A table kept by ``merge_partitions``; an emptied partition holds one row of nulls, which is hidden."""
    rows = spark.read.parquet(path)
    return rows.na.drop("all", subset=[c for c in rows.columns if c != partition_by])


def merge_partitions(spark: SparkSession, path: str, source: DataFrame, on: Sequence[str], partition_by: str,
                     matched: Sequence[mutate.WhenMatched], not_matched: Sequence[mutate.WhenNotMatched] = ()) -> list:
    """Merge ``source`` into a stored table, rewriting only the partitions it can change.

    Those are the partitions that hold a matched key and those that ``source``
    names.  They are found from the key columns alone; only they are joined and
    replaced, and all other files stay as they are.  A row may move to the
    partition that its source row names.  The new rows are complete before any
    partition is replaced, so a failed merge leaves the table as it was.
    ``source`` has one row per key.  Returns the replaced partitions' values.
    """
    target = read_merged(spark, path, partition_by)
    held = source.select(*on, F.col(partition_by).alias("__new")).join(
        target.select(*on, F.col(partition_by).alias("__old")), list(on), "left")
    places = F.array("__old", "__new") if not_matched else F.when(F.col("__old").isNotNull(), F.array("__old", "__new"))
    touched = {r[0] for r in held.select(F.explode(places).alias("place")).where("place is not null").distinct().collect()}
    changing = target.where(F.col(partition_by).isin(*touched))
    ready = f"{new_work_dir(spark, 'merged')}/rows"
    mutate.merge(changing, source.select(*target.columns), on, matched, not_matched, check_conflicts=False).write.parquet(ready)
    merged = spark.read.schema(target.schema).parquet(ready)
    filled = {r[0] for r in merged.select(partition_by).distinct().collect()}
    if not filled <= touched:
        raise ValueError(f"rows would move to partitions that the source does not name: {filled - touched}")
    empty = spark.createDataFrame([(place,) for place in touched - filled], target.select(partition_by).schema)
    overwrite_partitions(merged.unionByName(empty, allowMissingColumns=True), path, [partition_by])
    fs.delete(spark, ready)
    return sorted(touched)


def publish(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Make ``name`` stand for the Parquet folder ``location``.

    The name is a catalog view, which Spark replaces in one step: it always
    exists, and a reader gets either the old folder or the new one.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`")
    return spark.table(name)


def replace_table(spark: SparkSession, name: str, df: DataFrame, location: str) -> DataFrame:
    """Replace published table ``name``, rows and schema, by ``df`` (which may read ``name`` itself).

    The new rows are written completely to a fresh ``location`` before the
    name moves there, so no reader sees a partial table.
    """
    df.write.mode("errorifexists").parquet(location)
    return publish(spark, name, location)


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Location, number of data files and their total size.

    Spark lists the files and adds up their sizes; no file is opened, as their content isn't selected.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("length").agg(F.count("*").alias("num_files"), F.coalesce(F.sum("length"), F.lit(0)).alias("size_in_bytes")).select(
        F.lit(path).alias("location"), "num_files", "size_in_bytes")


class TableWithRules:
    """A Parquet table with a fixed schema, named constraints and generated columns.

    ``append`` conforms the batch to the schema by name (refusing extra
    columns and different types, or widening the schema when evolution is
    allowed), fills or checks generated columns, checks the constraints and
    only then writes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType,
                 generated: Mapping[str, Column] | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.generated = dict(generated or {})
        self.constraints: dict[str, Column] = {}

    def read(self) -> DataFrame:
        if not fs.has_files(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)  # columns that older files lack are null

    def add_constraint(self, name: str, condition: Column) -> None:
        """Add a constraint; refused when a stored row already violates it."""
        if violations := self.add_constraints({name: condition})[name]:
            raise mutate.ConstraintViolation(f"{violations} stored rows violate {name}; constraint not added")

    def add_constraints(self, constraints: Mapping[str, Column]) -> dict[str, int]:
        """Add those that no stored row violates; returns each one's violations, all counted in one pass."""
        violations = {r["name"]: r["violations"] for r in mutate.violation_counts(self.read(), constraints).collect()}
        self.constraints.update({name: condition for name, condition in constraints.items() if not violations[name]})
        return violations

    def prepare(self, df: DataFrame, evolve: bool = False) -> DataFrame:
        for name, expr in self.generated.items():
            df = mutate.with_generated(df, name, expr)
        if evolve:
            self.schema = mutate.evolve(self.schema, df, allow=True)
        out = mutate.conform(df, self.schema)
        mutate.check_constraints(out, self.constraints)
        return out

    def append(self, df: DataFrame, evolve: bool = False) -> None:
        """Append after every check has passed; a refused batch writes nothing."""
        out = self.prepare(df, evolve)
        out.write.mode("append").parquet(self.path)


def temp_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
