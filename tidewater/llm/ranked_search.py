"""Ranked keyword search: the best documents for each of many short queries.

Every document is reduced to the counts of the terms that the queries use.  A
term's impact is what it adds to the document's score.  A document's impacts
are folded into a sketch: each term hashes to a coordinate, which keeps the
largest impact.  The coordinates of a query's terms add up to an upper bound of
the document's score, looked up for many documents at once.  Documents are then
scored exactly in descending order of their bounds, until no bound reaches the
k-th best score.  Nothing is lost, since no score exceeds its bound.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.work import bound_batches, staged

#: Coordinates of a sketch, and documents whose sketches are held at once.
WIDTH, ROWS = 4096, 1024
#: Queries answered in one pass over the documents.
BLOCK_QUERIES = 2000
#: Parts into which the candidates of one query are dealt before the last ranking.
SHARDS = 64
NO_ID = -(1 << 63)

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates terms.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return text.translate(FOLD).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: its length ``n`` in terms, and the ``terms`` of the vocabulary with their ``counts``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)  # the terms of at most BLOCK_QUERIES queries
    bound_batches(docs.sparkSession)
    lists = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            lengths, found = [], []
            for text in pc.cast(batch.column(1), pa.binary()):
                words = terms_of(text.as_py() or b"")
                seen = Counter(map(number, words))
                seen.pop(None, None)
                lengths.append(len(words))
                found.append(seen)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array([list(s) for s in found], lists),
                 pa.array([list(s.values()) for s in found], lists)], names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<int>")


class TopScores:
    """The k best documents of every query among the documents of one task."""

    def __init__(self, queries: list[list[int]], weights: np.ndarray, places: np.ndarray, documents: int, total: int, k: int) -> None:
        self.queries = [np.array(q, np.int64) for q in queries]
        self.weights, self.places, self.documents, self.total, self.k = weights, places, documents, total, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]
        self.wanted = np.zeros(len(weights), bool)

    def add(self, ids: list[int | None], lengths: list[int], starts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Take in documents whose terms lie in ``terms[starts[i]:starts[i + 1]]``."""
        size = len(ids)
        rows = np.repeat(np.arange(size), np.diff(starts))
        norm = np.array([50 + 50 * n * self.documents // self.total for n in lengths], np.int64)
        impacts = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[rows]))
        sketch = np.zeros(WIDTH * size, np.int64)
        np.maximum.at(sketch, self.places[terms] * size + rows, impacts)
        sketch = sketch.reshape(WIDTH, size)
        for query, best in zip(self.queries, self.best, strict=True):
            bounds = sketch[self.places[query]].sum(axis=0)
            hopeful = np.flatnonzero(bounds >= (best[0][0] if len(best) == self.k else 1))
            if not len(hopeful):
                continue
            self.wanted[query] = True
            for row in hopeful[np.argsort(-bounds[hopeful])].tolist():
                if len(best) == self.k and bounds[row] < best[0][0]:
                    break
                own = slice(starts[row], starts[row + 1])
                score = int(impacts[own][self.wanted[terms[own]]].sum())
                entry = (score, NO_ID if ids[row] is None else -ids[row])
                if score > 0 and len(best) < self.k:
                    heapq.heappush(best, entry)
                elif score > 0 and entry > best[0]:
                    heapq.heapreplace(best, entry)
            self.wanted[query] = False


def _blocks(queries: DataFrame) -> Iterator[tuple[list, list[set[bytes]]]]:
    """Query ids and their terms, in blocks of bounded size; rows that share an id are one query."""
    rows = queries.select("item_id", F.col("text").cast("string")).orderBy("item_id").toLocalIterator()
    ids, terms = [], []
    for item, group in groupby(rows, key=lambda r: r.item_id):
        ids.append(item)
        terms.append({t for r in group for t in terms_of((r.text or "").encode())})
        if len(ids) == BLOCK_QUERIES:
            yield ids, terms
            ids, terms = [], []
    if ids:
        yield ids, terms


def _search(docs: DataFrame, ids: list, terms: list[set[bytes]], k: int, item_type: str) -> DataFrame:
    """Per task, the k best documents for each query of one block."""
    context = docs.sparkSession.sparkContext
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*terms)))}
    counts = staged(term_counts(docs, vocabulary), "term-counts")
    documents, total = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, found in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = found
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    places = np.array([zlib.crc32(t) % WIDTH for t in vocabulary], np.int64)
    setup = context.broadcast(([sorted(vocabulary[t] for t in q) for q in terms], weights, places, documents, total or 1, k))
    names = context.broadcast(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = TopScores(*setup.value)
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS):
                batch = whole.slice(first, ROWS)
                lists = batch.column(2)
                starts = lists.offsets.to_numpy()
                top.add(batch.column(0).to_pylist(), batch.column(1).to_pylist(), starts - starts[0],
                        lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64))
        found = [(item, None if own == NO_ID else -own, score)
                 for item, best in zip(names.value, top.best, strict=True) for score, own in best]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["item_id", "doc_id", "score"])

    return counts.mapInArrow(run, f"item_id {item_type}, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``.  The query set passes through the driver in blocks; documents
    never do.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.
    Equal scores rank by ascending ``doc_id``, a null id last.  Null and empty
    texts match nothing, repeated documents rank one by one, and query rows
    with the same id are one query.
    """
    item_type = queries.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {item_type}, doc_id long, score long")
    for ids, terms in _blocks(queries):
        if any(terms):
            found = found.union(_search(docs, ids, terms, k, item_type))
    best_first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for group in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS))], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
