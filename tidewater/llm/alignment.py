"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a text into byte ranges.  Where ranges of both end at the
same byte, the text falls into groups.  Most groups are one token against one,
so the two lists of range ends agree over long stretches at a fixed shift of
their indices.  Such stretches are jumped by comparing slices of doubling
length; a group where they disagree is walked token by token and changes the
shift.  Tokens of one group are linked, and pairs of ids are then ranked by how
many documents link them.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.llm.work import bound_batches, staged

#: How a byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Most id pairs that are sent to every worker; a pair is among them if enough documents link it.
FREQUENT_PAIRS = 1_000_000
#: Links of a group up to which they are listed one by one before counting.
LISTED_LINKS = 64
PAIR = 1 << 32


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Ids and byte ranges of a text by a byte-level vocabulary and by a SentencePiece model."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        definition, letters = json.loads(vocabulary), byte_characters()
        special = {t["content"] for t in definition["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, p)): i for p, i in definition["model"]["vocab"].items() if p not in special}
        self.bytes_encoder = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=model)
        ids = range(self.pieces.get_piece_size())
        names = [self.pieces.id_to_piece(i) for i in ids]
        piece_bytes = [bytes([int(names[i][1:-1], 16)]) if self.pieces.is_byte(i) else
                       names[i].replace("▁", " ").encode() for i in ids]
        known = {i: raw for raw, i in ranks.items()}
        self.raw = [[known.get(i, b"") for i in range(max(known) + 1)], piece_bytes]
        self.sizes = [np.array([len(r) for r in raw]) for raw in self.raw]
        self.labels = [[f"{i}|" for i in range(len(self.raw[0]))], [str(i) for i in ids]]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of ``text`` with a space before it, or none if either tokenizer doesn't give back its bytes."""
        spaced = " " + text
        both = self.bytes_encoder.encode_ordinary(spaced), self.pieces.encode(text)
        expected = spaced.encode()
        if text and all(b"".join(map(raw.__getitem__, ids)) == expected for raw, ids in zip(self.raw, both, strict=True)):
            return both
        return [], []

    def ends(self, which: int, ids: list[int]) -> list[int]:
        return np.cumsum(self.sizes[which][ids]).tolist() if ids else []


def shared_groups(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int, bool]]:
    """Walk two lists of range ends that finish at the same byte.

    Yields index ranges (from a, to a, from b, to b) and whether they are a
    stretch of groups with one token on each side; every other group comes alone.
    """
    i = j = 0
    while i < len(a):
        start, shift, step = i, j - i, 1
        while i < len(a) and a[i:i + step] == b[i + shift:i + shift + step]:
            i += step
            step *= 2
        i = min(i, len(a))
        while step > 1 and i < len(a):
            step //= 2
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        j = i + shift
        if i > start:
            yield start, i, start + shift, j, True
        if i < len(a):
            first, other = i, j
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            yield first, i, other, j, False


def align(tokenizers: Tokenizers, text: str) -> tuple:
    """(tokens a, tokens b, groups, links, groups as text, linked ids a, linked ids b, times linked) of one text."""
    ids_a, ids_b = tokenizers.encode(text)
    label_a, label_b = (names.__getitem__ for names in tokenizers.labels)
    parts, left, right, large, links = [], [], [], Counter(), 0
    for i, i_end, j, j_end, single in shared_groups(tokenizers.ends(0, ids_a), tokenizers.ends(1, ids_b)):
        own, other = ids_a[i:i_end], ids_b[j:j_end]
        if single:
            parts.extend(map(add, map(label_a, own), map(label_b, other)))
            left += own
            right += other
            links += len(own)
            continue
        parts.append(f"{','.join(map(str, own))}|{','.join(map(label_b, other))}")
        links += len(own) * len(other)
        if len(own) * len(other) <= LISTED_LINKS:
            left += [x for x in own for _ in other]
            right += other * len(own)
        else:
            times = Counter(other)
            for x, n in Counter(own).items():
                for y, m in times.items():
                    large[x * PAIR + y] += n * m
    keys, times = np.unique(np.array(left, np.int64) * PAIR + np.array(right, np.int64), return_counts=True)
    if large:
        large.update(dict(zip(keys.tolist(), times.tolist(), strict=True)))
        keys, times = np.array(list(large), np.int64), np.array(list(large.values()), np.int64)
    return len(ids_a), len(ids_b), len(parts), links, ";".join(parts), keys // PAIR, keys % PAIR, times


@lru_cache(maxsize=1)
def _tokenizers(vocabulary: str, model: bytes) -> Tokenizers:
    """One pair of tokenizers for all tasks of a Python worker."""
    return Tokenizers(vocabulary, model)


ALIGNED = ("doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "a array<int>, b array<int>, times array<long>")


def align_documents(docs: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """Align the tokens of every whole text.

    ``vocabulary_file`` is a byte-level BPE definition (tokenizer a),
    ``model_file`` a SentencePiece model (tokenizer b).  Special tokens' strings
    are plain text.  Returns one row per document: the numbers of tokens,
    groups and links, ``groups`` (decimal ids, ``a1,a2|b1;a3|b2,b3``), and each
    linked id pair once (``a``, ``b``) with the ``times`` it is linked.  Texts
    that are null, empty, or not given back byte for byte have no tokens.
    """
    with open(vocabulary_file, encoding="utf-8") as first, open(model_file, "rb") as second:
        files = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))  # two vocabulary files
    schema = ALIGNED.format(docs.schema["doc_id"].dataType.simpleString())
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*files.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                found = zip(*(align(tokenizers, text.as_py() or "") for text in batch.column(1)), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, f.type) for c, f in zip(found, list(arrow)[1:], strict=True))], schema=arrow)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per id pair: how many documents link it (``docs``), and whether no pair of its ``a`` has more (``best``)."""
    counts = aligned.select(F.inline(F.arrays_zip("a", "b"))).groupBy("a", "b").agg(F.count("*").alias("docs"))
    counts = staged(counts, "pair-counts")
    highest = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(highest, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def link_strength(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Add to stored alignments how common their links are among all documents.

    ``n_best`` counts the links whose pair is the most common one of its id
    ``a`` (ties included), ``count_sum`` adds up the pairs' document counts.
    Pairs in at least one of every ``frequent_pairs`` links between documents
    and pairs cannot be more than that number.  They go to every worker; only
    the rare others are joined, and none of those has many rows.
    """
    spark = aligned.sparkSession
    counts = staged(pair_counts(aligned), "pair-ranks")
    enough = -(-(counts.agg(F.sum("docs")).first()[0] or 1) // frequent_pairs)
    common = counts.where(F.col("docs") >= enough).select(
        (F.col("a") * F.lit(PAIR) + F.col("b")).alias("pair"), "docs", "best").orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast(tuple(common.column(i).to_numpy() for i in range(3)))
    own = [f for f in aligned.schema if f.name not in ("a", "b", "times")]
    schema = StructType([*own, *StructType.fromDDL("n_best long, count_sum long, rare array<struct<a:int,b:int,times:long>>")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = known.value
        for batch in batches:
            a, b, times = (batch.column(c) for c in ("a", "b", "times"))
            starts = a.offsets.to_numpy() - a.offsets[0].as_py()
            a, b, times = (c.flatten().to_numpy() for c in (a, b, times))
            keys = a.astype(np.int64) * PAIR + b
            at = np.minimum(np.searchsorted(pairs, keys), max(len(pairs) - 1, 0))
            hit = pairs[at] == keys if len(pairs) else np.zeros(len(keys), bool)
            sums = [np.concatenate([[0], np.cumsum(np.where(hit, v, 0))]) for v in
                    ((times * docs[at], times * best[at]) if len(pairs) else (times, times))]
            count_sum, n_best = (s[starts[1:]] - s[starts[:-1]] for s in sums)
            misses = np.concatenate([[0], np.cumsum(~hit)])[starts]
            rare = pa.ListArray.from_arrays(pa.array(misses, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(c[~hit], t) for c, t in ((a, pa.int32()), (b, pa.int32()), (times, pa.int64()))], names=["a", "b", "times"]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in own), pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()),
                 rare.cast(arrow.field("rare").type)], schema=arrow)

    found = staged(aligned.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "link-strength")
    rare = found.select("row", F.inline("rare")).join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("docs")).alias("more_count"))
    total = lambda known, more: (F.col(known) + F.coalesce(F.col(more), F.lit(0))).alias(known)
    return found.join(rare, "row", "left").select(
        *[f.name for f in own], total("n_best", "more_best"), total("count_sum", "more_count"))


def alignment_report(docs: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """One row per document: tokens, groups, links and their strength, with a SHA-256 of the groups."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_documents(docs, vocabulary_file, model_file).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "a", "b", "times")
    return link_strength(staged(aligned, "aligned")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
