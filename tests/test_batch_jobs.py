import pytest

from compare import assert_same, duck_for
from tidewater.plans import orders


def test_supplier_hierarchy(spark, sf_small):
    from tidewater.plans import suppliers
    out = suppliers.supplier_hierarchy(spark, sf_small)
    assert_same(out, duck_for(sf_small), suppliers.SUPPLIER_HIERARCHY_SQL)
    assert out.count() == 100


def test_hierarchy_skips_cycles(spark, tmp_path):
    from pyspark.sql import functions as F
    from tidewater.operators.hierarchy import walk_down
    # Made-up nodes: 1 is a root (parent 9 absent); 4 and 5 form a cycle.
    nodes = spark.createDataFrame([(1, 9), (2, 1), (3, 2), (4, 5), (5, 4), (6, None)],
                                  "k long, p long")
    rows = {r.k: (r.root_key, r.depth, list(r.path)) for r in
            walk_down(spark, nodes, "k", F.col("p"), str(tmp_path)).collect()}
    assert rows == {1: (1, 0, [1]), 2: (1, 1, [1, 2]), 3: (1, 2, [1, 2, 3]), 6: (6, 0, [6])}


def test_settings_for_input_scale():
    from tidewater.session import settings_for_input
    small = settings_for_input(10 * 1024 ** 2)
    big = settings_for_input(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert big["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (128 * 1024 ** 2))
    assert big["spark.sql.files.maxPartitionBytes"] == str(128 * 1024 ** 2)
