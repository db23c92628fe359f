"""Supplier hierarchy job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import tables
from tidewater.operators.hierarchy import walk_down
from tidewater.session import new_work_dir


def supplier_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk the supplier hierarchy (parent = key div 2) from its roots: depth, root and path."""
    suppliers = tables.read(spark, data_dir, "supplier")
    return walk_down(spark, suppliers, "s_suppkey", F.expr("s_suppkey div 2"),
                     new_work_dir(spark, "supplier-tree"))


SUPPLIER_HIERARCHY_SQL = """
WITH RECURSIVE walk(s_suppkey, root_key, depth, path) AS (
  SELECT s.s_suppkey, s.s_suppkey, 0, [s.s_suppkey] FROM supplier s
  WHERE s.s_suppkey // 2 = s.s_suppkey
     OR NOT EXISTS (SELECT 1 FROM supplier p WHERE p.s_suppkey = s.s_suppkey // 2)
  UNION ALL
  SELECT c.s_suppkey, w.root_key, w.depth + 1, list_append(w.path, c.s_suppkey)
  FROM walk w JOIN supplier c ON c.s_suppkey // 2 = w.s_suppkey AND c.s_suppkey <> w.s_suppkey)
SELECT s_suppkey, root_key, CAST(depth AS INTEGER) AS depth, path FROM walk
"""
