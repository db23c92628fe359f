"""Near-duplicates by SimHash: fingerprints, a byte-position index, linked groups.

A fingerprint has 64 bits.  Two fingerprints that differ in at most two bits
agree in at least six of their eight bytes, so at least two of their four
byte pairs are equal.  The inverted index therefore lists fingerprints under
the position and value of two byte pairs at once (six lists for each
fingerprint), which keeps the lists short where single bytes would list every
256th fingerprint.  For each pair met in a list the equal bytes are tallied;
pairs with six or more are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.work import keep_one, map_rows, staged, text_key

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Lists longer than this are linked through shared neighbour codes, not by pairs.
LONG_LIST = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of ``text`` over its shingles of ``words`` words.

    Bit i is set when it is set in more than half of the shingles' XXH64
    values.  Letters A-Z count as a-z; a text shorter than a shingle is one
    shingle, and a text without words has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(min(words, len(parts)))), strict=False))
    total = max(1, len(parts) - words + 1)
    counts = np.zeros(64, np.int64)
    hashes = (xxhash.xxh64_intdigest(s, SEED) for s in shingles)
    for start in range(0, total, HASHES_AT_ONCE):
        block = np.fromiter(hashes, "<u8", min(HASHES_AT_ONCE, total - start))
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fp) for every row of ``docs``."""
    def each(rows: dict[str, list]) -> dict[str, list]:
        return {"doc_id": rows["doc_id"], "text_key": rows["text_key"],
                "fp": [fingerprint(t, words) for t in rows["text"]]}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text"), each,
                    f"doc_id {kind}, text_key long, fp long")


def equal_bytes(a: Column, b: Column) -> Column:
    """How many of the eight byte positions hold the same value."""
    differing = a.bitwiseXOR(b)
    return sum((F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8))


def close_pairs(distinct: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that join all within two bits.

    Short index lists give every close pair.  A list longer than ``long_list``
    would give too many pairs, so its members name all codes within one bit of
    themselves; two members within two bits share such a code, and each code's
    members (33 at most) are linked to the smallest.  Every link is real, and
    whatever is close ends up in one connected group.
    """
    pairs = list(combinations(range(4), 2))
    block = lambda i: F.shiftrightunsigned("fp", 16 * i).bitwiseAND(F.lit(0xFFFF))
    lists = F.array(*[F.struct(F.lit(n).alias("at"), (F.shiftleft(block(i), 16) + block(j)).alias("value"))
                      for n, (i, j) in enumerate(pairs)])
    postings = distinct.select("fp", F.explode(lists).alias("e")).select("fp", "e.at", "e.value")
    shared = postings.groupBy("at", "value").agg(F.count("*").alias("size")).where("size > 1")
    index = staged(postings.join(shared, ["at", "value"]), "postings")

    short = index.where(F.col("size") <= long_list)
    a, b = short.alias("a"), short.alias("b")
    met = a.join(b, (F.col("a.at") == F.col("b.at")) & (F.col("a.value") == F.col("b.value"))
                 & (F.col("a.fp") < F.col("b.fp")))
    x, y = F.col("a.fp"), F.col("b.fp")
    near = met.where(equal_bytes(x, y) >= 8 - MAX_BITS).where(F.bit_count(x.bitwiseXOR(y)) <= MAX_BITS)

    free = [[b for b in range(64) if b // 16 not in p] for p in pairs]
    signed = lambda bit: (1 << bit) - ((1 << 64) if bit == 63 else 0)
    flips = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(signed(b)).cast("long") for b in bits]) for bits in free])
    codes = index.where(F.col("size") > long_list).select(
        "fp", "at", "value", F.explode(F.element_at(flips, F.col("at") + 1)).alias("flip"))
    hubs = codes.groupBy("at", "value", F.col("fp").bitwiseXOR(F.col("flip")).alias("code")).agg(
        F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    through = hubs.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a != b")
    return near.select(x.alias("a"), y.alias("b")).union(through)


def near_groups(docs: DataFrame) -> DataFrame:
    """Every row with its fingerprint and linked group.

    Returns ``doc_id``, ``text_key``, ``fp``, ``component_id`` (smallest doc_id
    reachable over links; null only if the whole group has null ids) and
    ``first`` (the row that stands for the group), one row per row of ``docs``.
    """
    rows = staged(fingerprints(docs), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    distinct = staged(rows.groupBy("fp").agg(F.min(order).alias("first")), "distinct-fingerprints")
    groups = connected_components(close_pairs(distinct.select("fp")))
    placed = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    placed = staged(placed, "placed-fingerprints")
    firsts = staged(placed.groupBy("component").agg(F.min("first").alias("first")), "group-firsts")
    labels = staged(placed.select("fp", "component").join(firsts, "component").select("fp", "first"), "labels")
    return rows.join(labels, "fp").select(
        "doc_id", "text_key", "fp", F.col("first.doc_id").alias("component_id"), "first")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) for every row."""
    return near_groups(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each linked group: the one with the smallest doc_id."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    members = near_groups(docs).groupBy("doc_id", "text_key", (order == F.col("first")).alias("keeper")).agg(
        F.count("*").alias("repeats"))
    return keep_one(docs, staged(members.where("not keeper or repeats > 1"), "near-copies"))
