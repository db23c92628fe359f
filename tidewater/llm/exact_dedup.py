"""Exact duplicates by progressive refinement: length, then prefix, then full hash.

Two texts are equal when they are identical after each run of ASCII white
space becomes one space.  Null texts count as empty, and empty texts equal
each other.  Rows that share length and prefix with another row have their full text
hashed where they are read, so only hashes are shuffled.  A broadcast bitmap of
fixed size picks these rows; at very many of them it lets others through too,
which are hashed for nothing and change no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.work import keep_one, per_key, same_row, staged, text_key

PREFIX_CHARS = 256
#: Rows of the broadcast bitmap, 64 bits each: about 10 MB at most.
BITMAP_ROWS = 1 << 18


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _place(rows: int) -> list[Column]:
    """Row and bit of a text key in a bitmap of ``rows`` rows."""
    return [F.pmod(F.shiftright("text_key", 6), F.lit(rows)).alias("at"), F.expr("shiftleft(1L, int(text_key & 63))").alias("bit")]


def among(texts: DataFrame, suspects: DataFrame, bitmap_rows: int = BITMAP_ROWS) -> DataFrame:
    """The rows of ``texts`` whose text_key occurs in ``suspects``, and some others; ``texts`` is not shuffled."""
    bitmap = suspects.select(*_place(bitmap_rows)).groupBy("at").agg(F.bit_or("bit").alias("bits"))
    texts = texts.select("*", *_place(bitmap_rows))
    marked = (texts["at"] == bitmap["at"]) & (F.col("bits").bitwiseAND(F.col("bit")) != 0)
    return texts.join(F.broadcast(bitmap), marked, "left_semi").drop("at", "bit")


def copy_groups(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Members of every group of two or more equal texts.

    Returns one row per distinct (doc_id, text) in such a group: ``doc_id``,
    ``text_key``, ``repeats`` (how often that very row occurs), ``keep_id``
    (smallest id of the group; null ids come last), ``group_size`` (rows) and
    ``keeper`` (true for the row that stays).  Texts without a copy are absent.
    """
    clean = normalised(F.col("text"))
    sketch = staged(docs.select(
        "doc_id", text_key(F.col("text")).alias("text_key"), F.length(clean).alias("n"),
        F.xxhash64(F.substring(clean, 1, prefix_chars)).alias("prefix")), "length-prefix")
    by_length = per_key(sketch, ["n"], F.count("*").alias("rows")).where("rows > 1")
    same_length = sketch.join(by_length, "n", "left_semi")
    by_prefix = per_key(same_length, ["n", "prefix"], F.count("*").alias("rows")).where("rows > 1")
    suspects = same_length.join(by_prefix, ["n", "prefix"], "left_semi")

    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    hashed = staged(
        among(keyed, suspects).select("doc_id", "text_key", F.sha2(clean, 256).alias("full_hash"))
        .groupBy("doc_id", "text_key", "full_hash")
        .agg(F.count("*").alias("repeats")), "full-hash")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    groups = per_key(hashed, ["full_hash"], F.min(order).alias("first"), F.sum("repeats").alias("group_size"))
    return hashed.join(groups.where("group_size > 1"), "full_hash").select(
        "doc_id", "text_key", "repeats", F.col("first.doc_id").alias("keep_id"), "group_size",
        (order == F.col("first")).alias("keeper"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without its repeated texts: the smallest doc_id of each group stays."""
    return keep_one(docs, staged(copy_groups(docs), "copies"))


def copy_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which document stands for it, and its text's SHA-256."""
    every = (docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                         F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
             .groupBy("doc_id", "text_key", "text_sha256").agg(F.count("*").alias("copies")))
    members = copy_groups(docs)
    found = every.join(members, same_row(every, members), "left")
    row = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("nth")
    return found.select(
        every["doc_id"], F.when(F.col("keeper").isNull(), every["doc_id"]).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("keeper", F.lit(True)).alias("keeper"), "text_sha256", row,
    ).select("doc_id", "keep_id", "group_size", (F.col("keeper") & (F.col("nth") == 1)).alias("kept"), "text_sha256")
