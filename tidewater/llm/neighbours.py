"""Near-duplicate embeddings by NN-descent: neighbours of neighbours are likely neighbours.

Every distinct vector keeps a short list of its nearest neighbours within its
label.  Lists start from random-hyperplane blocks and improve in rounds: all
vectors in a neighbourhood are compared with each other, and better neighbours
enter the lists.  Pairs at or above the threshold are links, and linked vectors
form components.  Only neighbours within twice the threshold's angle are listed:
others cannot share a linked vector, so they lead to no link.  A list may still
be too short for a vector with many links, so every comparison also reports
which of its vectors are linked, directly or through others, whether or not the
links enter a list.  Links are then counted over whole components, compared
block by block.  The more blocks there are, the more often they are drawn
afresh, so that two vectors at the threshold still meet.  A sample of vectors is
compared with all others to audit the recall; while it is too low, new blocks
follow and full lists grow, and a search that stays incomplete is an error.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.llm.components import connected_components
from tidewater.llm.work import bound_batches, per_key, staged

THRESHOLD = 0.93
NEIGHBOURS = 8
BLOCK = 1024
#: Vectors of a component that are compared at once when its links are counted, and rows of the score matrix held.
TILE = 8192
TILE_ROWS = 512
MAX_BITS = 60
#: Chance that two vectors at the threshold share a block of at least one table.
MEETING = 0.99
#: The audit asks ever more vectors, in these steps, until so many of them have links.
AUDIT_STEPS = (400, 1600, 6400, *[25_600] * 4)
AUDITED = 100
AUDIT_TILE = 1024
RECALL = 0.97
ATTEMPTS = 5
COMPARED = "node long, other long, score double, linked boolean"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision; scaling by the largest part first avoids overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def by_group(df: DataFrame, keys: list[str], each: Callable[[dict[str, np.ndarray]], list[np.ndarray] | None],
             schema: str) -> DataFrame:
    """Apply ``each`` to the columns of every group, as arrays; groups are small and stream by in key order."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    bound_batches(df.sparkSession)
    names = [c for c in df.columns if c not in keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            yield from whole(table, False)
            rest = table.slice(cuts(table)[-1]) if table.num_rows else None
        if rest is not None and rest.num_rows:
            yield from whole(rest, True)

    def cuts(table: pa.Table) -> list[int]:
        ids = np.stack([table[k].to_numpy() for k in keys])
        return [0, *(np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1).tolist()]

    def whole(table: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        columns = {n: _matrix(table[n].combine_chunks()) if pa.types.is_list(table[n].type) else table[n].to_numpy()
                   for n in names}
        edges = cuts(table) + ([table.num_rows] if last else [])
        made = [m for a, b in zip(edges, edges[1:]) if (m := each({n: c[a:b] for n, c in columns.items()}))]
        if made:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*made), arrow)], schema=arrow)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per distinct comparable vector of a label: node, kind, embedding and its number of rows.

    Vectors compare only with the same label and length; shorter ones are
    padded with zeros, which changes no cosine.
    """
    usable = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
        " and exists(embedding, x -> x != 0)")
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0).cast("float"), F.lit(longest) - F.size("embedding")))
    return usable.groupBy(node_of(usable).alias("node")).agg(
        F.first(F.xxhash64("label", F.size("embedding"))).alias("kind"), F.first(padded).alias("vector"),
        F.count("*").alias("copies"))


def node_of(vectors: DataFrame):
    return F.xxhash64(vectors["label"], vectors["embedding"])


def reach(threshold: float) -> float:
    """The cosine at twice the threshold's angle, the furthest that two vectors linked with a third can be apart."""
    return math.cos(min(2 * math.acos(threshold), math.pi))


def _best(scores: np.ndarray, nodes: np.ndarray, floor: np.ndarray, keep: int) -> list[np.ndarray]:
    """The ``keep`` best others of each row, where they beat the row's floor."""
    np.fill_diagonal(scores, -2)
    keep = min(keep, len(nodes) - 1)
    rows = np.flatnonzero(scores.max(axis=1) > floor)
    top = np.argpartition(-scores[rows], keep - 1, axis=1)[:, :keep]
    row = np.repeat(rows, keep)
    found = scores[row, top.ravel()]
    good = (found > floor[row]) & (nodes[row] != nodes[top.ravel()])
    return [nodes[row][good], nodes[top.ravel()][good], found[good]]


def _first_linked(near: np.ndarray) -> np.ndarray:
    """The first row that each row is linked with, directly or through others; ``near`` holds the links."""
    np.fill_diagonal(near, True)
    first, rows = np.arange(len(near)), np.flatnonzero(near.sum(axis=1) > 1)
    near = near[np.ix_(rows, rows)]
    while len(rows):
        least = first.copy()
        least[rows] = np.where(near, first[rows], len(first)).min(axis=1)
        least = least[least]
        if (least == first).all():
            break
        first = least
    return first


def _compare(group: dict[str, np.ndarray], keep: int, threshold: float) -> list[np.ndarray] | None:
    """Compare all vectors of a group: the best others of each, and one row that ties each to its linked ones."""
    nodes = group["node"]
    if len(nodes) < 2:
        return None
    u = unit(group["vector"])
    scores = u @ u.T
    first = _first_linked(scores >= threshold)
    tied = np.flatnonzero(first != np.arange(len(first)))
    best = _best(scores, nodes, group.get("floor", np.full(len(nodes), reach(threshold))), keep)
    ties = [nodes[tied], nodes[first[tied]], np.ones(len(tied))]
    return [*map(np.concatenate, zip(best, ties)), np.arange(len(best[0]) + len(tied)) >= len(best[0])]


def table_count(bits: int, threshold: float) -> int:
    """How many tables of ``bits`` hyperplanes let two vectors at the threshold meet with the wanted chance."""
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return 1 if same >= MEETING else math.ceil(math.log(1 - MEETING) / math.log(1 - same))


def seed_lists(nodes: DataFrame, threshold: float, attempt: int = 0, keep: int = NEIGHBOURS, block: int = BLOCK) -> DataFrame:
    """First neighbours: vectors on the same side of random hyperplanes share a block."""
    sizes = per_key(nodes, ["kind"], F.count("*").alias("n")).where("n > 1")
    bits = F.least(F.lit(MAX_BITS), F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / block)))).cast("long")
    schema = "node long, kind long, at long, side long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    counts = np.array([table_count(b, threshold) for b in range(MAX_BITS + 1)])

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                data, bits = _matrix(batch["vector"]), batch["bits"].to_numpy()
                mask, tables = (np.int64(1) << bits) - 1, counts[bits]
                for t in range(tables.max()):
                    planes = np.random.default_rng([attempt, t]).standard_normal((int(bits.max()), data.shape[1])).T
                    side = ((data @ planes > 0) << np.arange(planes.shape[1], dtype=np.int64)).sum(axis=1).astype(np.int64)
                    rows = np.flatnonzero(tables > t)
                    yield pa.RecordBatch.from_arrays(
                        [batch["node"].take(pa.array(rows)), batch["kind"].take(pa.array(rows)),
                         pa.array(np.full(len(rows), t)), pa.array((side & mask)[rows])], schema=arrow)

    placed = nodes.join(sizes, "kind").select("node", "kind", "vector", bits.alias("bits")).mapInArrow(sides, schema)
    placed = placed.select("node", F.xxhash64("kind", F.lit(attempt), "at", "side").alias("block"))
    placed = _split(staged(placed, "blocks"), "block", 2 * block).join(nodes.select("node", "vector"), "node")
    placed = placed.select("block", "chunk", "node", "vector")
    return by_group(placed, ["block", "chunk"], lambda g: _compare(g, keep, threshold), COMPARED)


def _split(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Deal the rows of large groups into chunks of about ``most``, differently in each group.

    Vectors that share several groups would otherwise be kept apart in all of them.
    """
    sizes = per_key(rows, [key], F.count("*").alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / most)
    return rows.join(sizes, key).withColumn("chunk", F.pmod(F.xxhash64("node", key), chunks)).drop("size")


def shortest_lists(compared: DataFrame, threshold: float, keep: int = NEIGHBOURS) -> DataFrame:
    """Per node its best ``keep`` neighbours, the score a further one must beat, and the nodes it is tied to."""
    pair = F.when(~F.col("linked"), F.struct("score", "other"))
    lists = compared.groupBy("node").agg(F.slice(F.sort_array(F.collect_set(pair), False), 1, keep).alias("nearest"),
                                         F.collect_set(F.when(F.col("linked"), F.col("other"))).alias("ties"))
    last = F.try_element_at("nearest", F.lit(-1))["score"]
    return lists.withColumn("floor", F.when(F.size("nearest") < keep, F.lit(reach(threshold))).otherwise(last))


def descend(lists: DataFrame, nodes: DataFrame, threshold: float, keep: int = NEIGHBOURS) -> DataFrame:
    """Compare all members of each node's neighbourhood; returns ties, and neighbours that beat a list's last one."""
    around = lists.select(F.col("node").alias("centre"), F.col("other").alias("node")).union(
        lists.select(F.col("other").alias("centre"), "node")).distinct()
    around = _split(staged(around, "neighbourhoods"), "centre", 3 * keep)
    floors = per_key(lists, ["node"], F.max("floor").alias("floor"))
    known = nodes.select("node", "vector").join(floors, "node")
    rows = around.join(known, "node").select("centre", "chunk", "node", "vector", "floor")
    return by_group(rows, ["centre", "chunk"], lambda g: _compare(g, keep // 2, threshold), COMPARED)


def count_links(members: DataFrame, threshold: float, tile: int = TILE) -> DataFrame:
    """Links of every vector to the others of its component: (node, links), compared in pairs of tiles.

    ``members`` has node, component, vector and copies.  A task holds two
    tiles; only counts leave it, so a large component yields no list of pairs.
    """
    sizes = per_key(members, ["component"], F.count("*").alias("size"))
    dealt = members.join(sizes, "component").withColumn("tiles", F.ceil(F.col("size") / tile)).withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("tiles"))).withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
    rows = dealt.select("component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                        "node", "vector", "copies", F.signum(F.col("own") - F.col("other")).cast("int").alias("side"))

    def each(g: dict[str, np.ndarray]) -> list[np.ndarray] | None:
        u, copies, side = unit(g["vector"]), g["copies"], g["side"]
        within = side[0] == 0  # a tile with itself
        left, right = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
        links = np.zeros(len(u), np.int64)
        for i in range(0, len(left), TILE_ROWS):
            asks = left[i:i + TILE_ROWS]
            near = u[asks] @ u[right].T >= threshold
            if within:
                near[np.arange(len(asks)), asks] = False
            else:
                links[right] += copies[asks] @ near
            links[asks] += near @ copies[right]
        return [g["node"], links]

    return by_group(rows, ["component", "a", "b"], each, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def true_links(nodes: DataFrame, asked: DataFrame, threshold: float) -> DataFrame:
    """All links of the ``asked`` nodes, found by comparing them with every vector: (a, b)."""
    rows = asked.select("node", "kind", "vector").toPandas()
    ids, kinds = rows["node"].to_numpy(), rows["kind"].to_numpy()
    queries = unit(np.stack(rows["vector"])) if len(rows) else None
    arrow = to_arrow_schema(StructType.fromDDL("a long, b long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and queries is not None:
                node, kind, vectors = batch["node"].to_numpy(), batch["kind"].to_numpy(), unit(_matrix(batch["vector"])).T
                for i in range(0, len(ids), AUDIT_TILE):
                    own = slice(i, i + AUDIT_TILE)
                    q, n = np.nonzero((queries[own] @ vectors >= threshold)
                                      & (kinds[own, None] == kind) & (ids[own, None] != node))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[own][q]), pa.array(node[n])], schema=arrow)

    return nodes.select("node", "kind", "vector").mapInArrow(run, "a long, b long")


def audited_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """All links (a, b) of sampled nodes; the sample grows until ``AUDITED`` of them have links.

    Where links are rarer than the largest sample can show, the chance of
    meeting that sets the number of tables has to vouch for the rest.
    """
    total, start, seen, truth = nodes.count(), 0, 0, None
    place = F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(max(total, 1)))
    for step in AUDIT_STEPS:
        asked = nodes.where((place >= start) & (place < start + step))
        links = staged(true_links(nodes, asked, threshold), "audited-links")
        truth = links if truth is None else truth.union(links)
        start, seen = start + step, seen + links.select("a").distinct().count()
        if seen >= AUDITED or start >= total:
            break
    return truth


def share_found(truth: DataFrame, groups: DataFrame) -> float:
    """Share of the true links that lie within a component: over all links or over the vectors, whichever is less."""
    placed = truth.join(groups.toDF("a", "ca"), "a", "left").join(groups.toDF("b", "cb"), "b", "left")
    each = placed.groupBy("a").agg(F.count("*").alias("links"), F.count_if(F.col("ca") == F.col("cb")).alias("found"))
    return each.agg(F.least(F.sum("found") / F.sum("links"), F.avg(F.col("found") / F.col("links")))).first()[0] or 0.0


def linked_components(nodes: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """(node, component) of all nodes with links; audited, and refined until ``recall`` of the sample's links are found."""
    truth = audited_links(nodes, threshold)
    unlinked, known, groups = truth.isEmpty(), None, None
    for attempt in range(ATTEMPTS):
        keep = NEIGHBOURS << attempt  # only full lists grow by this
        seeds = seed_lists(nodes, threshold, attempt, keep)
        short = staged(shortest_lists(seeds if known is None else seeds.union(known), threshold, keep), "neighbours")
        lists = short.select("node", "floor", F.explode("nearest").alias("e")).select("node", "e.other", "e.score", "floor")
        better = staged(descend(lists, nodes, threshold, keep), "better-neighbours")
        known = lists.select("node", "other", "score", F.lit(False).alias("linked")).union(better)
        ties = short.select("node", F.explode("ties")).union(better.where("linked").select("node", "other"))
        groups = staged(connected_components((ties if groups is None else ties.union(groups)).toDF("a", "b")), "components")
        found = 1.0 if unlinked else share_found(truth, groups)
        if found >= recall:
            return groups
    raise RuntimeError(f"found only {found:.1%} of the links of the audited vectors")


def link_report(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and component of every row of ``vectors`` (vec_id, embedding, label).

    Rows whose label or vector is null, or whose vector is zero or holds null
    or non-finite parts, link with nothing.  Rows with equal vectors and labels
    are linked with each other.
    """
    nodes = staged(distinct_vectors(vectors), "vectors")
    groups = linked_components(nodes, threshold)
    links = count_links(nodes.join(groups, "node"), threshold)
    rows = vectors.select("vec_id", F.when(
        F.col("label").isNotNull() & F.col("embedding").isNotNull(), node_of(vectors)).alias("node"))
    placed = staged(nodes.select("node", "copies").join(groups, "node", "left").join(links, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "placed-vectors")
    rows = staged(rows.join(placed, "node", "left"), "vector-rows")
    firsts = staged(per_key(rows.where("component is not null"), ["component"], F.min("vec_id").alias("first")), "first-vectors")
    out = rows.join(firsts, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("first", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
