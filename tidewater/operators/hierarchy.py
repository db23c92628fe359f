"""Walking a parent-child hierarchy down from its roots.

The walk is breadth-first, one join per level: the current frontier joined
to the children whose parent it holds.  Each level is written to the shared
work folder before the next starts, so lineage stays one level deep, the
frontier never has to fit in memory, and the number of levels is the only
driver-side loop.  Every node has one parent, so each reachable node is
reached once, by one path.  Nodes on a cycle are never reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F


def walk_down(spark: SparkSession, nodes: DataFrame, key: str, parent: Column, work_dir: str) -> DataFrame:
    """Each node reachable from a root: key, root_key, depth and the path of keys from the root.

    A root is a node whose parent is null, is itself, or is not a node.
    """
    edges = nodes.select(F.col(key).alias("node"), parent.alias("parent")).where(
        F.col("node").isNotNull())
    known = edges.select(F.col("node").alias("parent"))
    roots = (edges.join(known, "parent", "left_anti")
             .unionByName(edges.where(F.col("parent").isNull() | (F.col("parent") == F.col("node"))))
             .select(F.col("node").alias(key), F.col("node").alias("root_key"),
                     F.lit(0).alias("depth"), F.array(F.col("node")).alias("path")))
    children = edges.where(F.col("parent").isNotNull() & (F.col("parent") != F.col("node")))
    level_dir = f"{work_dir}/levels"
    frontier = roots
    depth = 0
    while True:
        # The level's row count is observed during its write: no second job.
        seen = Observation(f"level_{depth}")
        (frontier.observe(seen, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{level_dir}/level={depth}"))
        if seen.get["rows"] == 0:
            break
        frontier = spark.read.parquet(f"{level_dir}/level={depth}")
        depth += 1
        frontier = (children.join(frontier.select(F.col(key).alias("parent"), "root_key", "path"),
                                  "parent")
                    .select(F.col("node").alias(key), "root_key", F.lit(depth).alias("depth"),
                            F.concat("path", F.array(F.col("node"))).alias("path")))
    return spark.read.parquet(level_dir).select(key, "root_key", F.col("depth").cast("int"), "path")
