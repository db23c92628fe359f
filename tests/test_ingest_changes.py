"""Feeds whose fields change, and tables whose files move, while readers keep the name."""
import datetime
import json

from pyspark.sql import functions as F

from tidewater import tables
from tidewater.plans import health
from tidewater.sources import ingest, layout
from tidewater.sources import tables as store
from tidewater.sources.versioned import VersionedTable
from tidewater.streaming import incremental as inc


def test_fields_added_after_the_schema_was_pinned_are_kept_with_their_types(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def land_and_ingest(name, *lines):
        (landing / name).write_text("\n".join(lines) + "\n")
        schema = ingest.pinned_schema(spark, str(landing), str(tmp_path / "schema.json"))
        return ingest.ingest_with_provenance(spark, str(landing), str(tmp_path / "table"), str(tmp_path / "cp"), schema)

    land_and_ingest("1.json", '{"id": 1}')
    out = land_and_ingest("2.json", '{"id": 2, "size": 5, "tags": ["a", null], "note": "5"}', "", "not json")
    rows = {r.id: r for r in out.collect()}
    assert set(rows) == {"1", "2", None} and out.count() == 3
    assert rows["1"].unexpected_fields is None and rows[None].unexpected_fields is None
    assert json.loads(rows["2"].unexpected_fields) == {"size": 5, "tags": ["a", None], "note": "5"}
    assert rows["2"].source_file.endswith("2.json")


def test_a_replaced_table_keeps_its_name_and_takes_the_new_schema(spark, tmp_path):
    name = store.temp_name("numbers")
    spark.range(4).write.parquet(str(tmp_path / "a"))
    old = store.publish(spark, name, str(tmp_path / "a"))
    store.replace_table(spark, name, old.select(F.col("id").cast("string"), F.lit(1).alias("one")), str(tmp_path / "b"))
    assert spark.table(name).dtypes == [("id", "string"), ("one", "int")] and spark.table(name).count() == 4
    assert old.count() == 4  # a reader of the old files can finish


def test_the_number_of_files_follows_the_size_of_the_table(spark, tmp_path):
    folder = str(tmp_path / "t")
    spark.range(20_000).repartition(20).write.parquet(folder)
    size = sum(f.stat().st_size for f in (tmp_path / "t").iterdir())
    assert layout.file_count(spark, folder) == 1
    assert layout.file_count(spark, folder, at_least=8) == 8
    assert layout.file_count(spark, folder, file_bytes=size // 5 + 1) == 5


def test_dropped_readings_are_counted_once_each(spark, odd_dir, tmp_path):
    paths = inc.Paths(str(tmp_path))
    health.run_readings_pipeline(spark, odd_dir, paths)
    counts = inc.read_metrics(spark, paths.metrics("readings_valid")).first()
    readings = tables.read(spark, odd_dir, "heart_readings")
    good = readings.where("heartrate > 0").count()
    assert (counts.passed_records, counts.failed_records) == (good, readings.count() - good)


def test_a_purge_leaves_files_of_earlier_runs_to_the_owner(spark, tmp_path):
    root, start = str(tmp_path / "t"), datetime.datetime(2026, 6, 1, tzinfo=datetime.timezone.utc)
    first = VersionedTable(spark, root, ["id"])
    first.commit(spark.range(2).withColumn("_change", F.lit("insert")), "WRITE", start)
    first.delete_where(F.col("id") == 1, start)
    later = VersionedTable(spark, root, ["id"])  # stands for another run
    later.purge(1, allow_short_retention=True)
    assert [r.id for r in later.as_of().collect()] == [0]
    assert later.retired_folders() == [f"{root}/g0"] and (tmp_path / "t" / "g0").exists()
