"""Harmonic packing: cut documents into reciprocal-capacity classes and fill sequences.

A document's ids are cut into pieces.  A piece of class k is at most 1/k of a
sequence long, so k of them always fit into one.  Cuts are placed where a
piece fills its class exactly; only a short tail leaves a gap, which the start
of a following document fills.  Every task fills the bins of each class on its
own, with no exchange between tasks.  What
remains in unfinished bins at a task's end is joined, cut into full sequences
and then into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.llm.alignment import byte_characters
from tidewater.llm.work import bound_batches

CAPACITY = 2048
END_ID = 1
#: Pieces of classes up to this one are cut to their exact length; shorter rests stay whole.
EXACT_CLASSES = 8
CACHED_WORDS = 500_000
#: Characters of text whose new words are encoded together.
GROUP_CHARS = 500_000
#: Share of a sequence up to which a gap is left as padding.
SMALL_GAP = 1 / 200
#: Ends a word where words are encoded together; words of letters below the limit never hold it.
WORD_END, PLAIN_BELOW = "\x01", "\u0250"
ID_BYTES = 4
MARKS = ".,;:!?|)\"*#$%&"


class WordEncoder:
    """Ids of whole texts, with the ids of words already met kept in memory.

    For tokenizers that drop white space and never join characters across it,
    as the word-level BPE files do.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = self.tokenizer.model.end_of_word_suffix
        #: By id, whether it ends a word.
        self.closes = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.closes[[i for piece, i in self.tokenizer.get_vocab().items() if suffix and piece.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.plain = self._plain_encoder(json.loads(definition)["model"], suffix) if suffix else None

    @staticmethod
    def _plain_encoder(model: dict, suffix: str):
        """The same vocabulary as byte ranks, for plain words, or None if its ids don't follow its merges.

        The mark that ends each word stands for the vocabulary's word-end suffix.
        """
        from tiktoken import Encoding

        vocabulary, letters = model["vocab"], byte_characters()
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(set(merged)):
            return None
        ranks = {}
        for piece, i in vocabulary.items():
            core = piece.removesuffix(suffix)
            if all(c in letters for c in core):
                ranks[bytes(map(letters.__getitem__, core)) + (WORD_END.encode() if core != piece else b"")] = i
        return Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers; new words are learned for many texts at once."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        # A text with these characters, which are white space to Python only, is encoded as it is.
        split = [None if any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split() for t in texts]
        here = set().union(*[w for w in split if w])
        if len(self.known) > CACHED_WORDS:  # keep the words in use, which are mostly the frequent ones
            self.known = {w: self.known[w] for w in here.intersection(self.known)}
        new = here.difference(self.known)
        if new:
            self._learn(new)
        find = self.known.__getitem__
        for text, words in zip(texts, split, strict=True):
            yield self._each([text])[0] if words is None else b"".join(map(find, words))

    def _each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode new words: plain words and their punctuation apart, in one go, all others one by one."""
        known, parts, odd = self.known, [], []
        for word in words:
            core = word.rstrip(MARKS)
            low = core.lower()
            if low.isalpha() and "Σ" not in core:
                parts.append((word, low, word[len(core):]))
            else:
                odd.append(word)
        cores = list({low for _, low, _ in parts}.difference(known))
        odd += {tail for _, _, tail in parts}.difference(known)
        plain = [c for c in cores if self.plain and max(c) < PLAIN_BELOW]
        for cores in (plain, [c for c in cores if not self.plain or max(c) >= PLAIN_BELOW]):
            if not cores:
                continue
            if cores is plain:
                together = self.plain.encode_ordinary(WORD_END.join(cores) + WORD_END)
            else:
                together = self.tokenizer.encode_batch_fast([" ".join(cores)], add_special_tokens=False)[0].ids
            ids = np.array(together, "<u4")
            cuts = [0, *((np.flatnonzero(self.closes[ids]) + 1) * ID_BYTES).tolist()]
            ids = ids.tobytes()
            if len(cuts) == len(cores) + 1:
                known.update(zip(cores, map(ids.__getitem__, map(slice, cuts, cuts[1:])), strict=True))
            else:
                odd += cores
        if odd:
            known.update(zip(odd, self._each(odd), strict=True))
        for word, low, tail in parts:
            known[word] = known[low] + known[tail] if tail else known[low]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(definition)


def piece_lengths(total: int, capacity: int = CAPACITY) -> list[int]:
    """Cut ``total`` ids into pieces, each of which fills its class or is a short rest."""
    pieces = [capacity] * (total // capacity)
    rest = total % capacity
    while rest:
        k = -(-capacity // rest)
        piece = capacity // k if k <= EXACT_CLASSES else rest
        pieces.append(piece)
        rest -= piece
    return pieces


class Packer:
    """Fills sequences from the documents of one task; rows leave as soon as a bin is full."""

    def __init__(self, first_id: int, capacity: int = CAPACITY) -> None:
        self.next_id, self.capacity = first_id, capacity
        self.bins: dict[int, list[tuple]] = defaultdict(list)
        self.gaps: list[tuple[list[tuple], int]] = []  # full bins and the room left in them
        self.rows: list[tuple] = []

    def add(self, doc_id: object, ids: bytes) -> None:
        total, start = len(ids) // ID_BYTES, 0
        piece = lambda n: (doc_id, start, total, ids[start * ID_BYTES:(start + n) * ID_BYTES])
        while self.gaps and start < total:
            pieces, room = self.gaps.pop()
            n = min(room, total - start)
            pieces.append(piece(n))
            start += n
            self._fill_or_close(pieces, room - n)
        for n in piece_lengths(total - start, self.capacity):
            k = self.capacity // n
            self.bins[k].append(piece(n))
            start += n
            if len(self.bins[k]) == k:
                pieces = self.bins.pop(k)
                self._fill_or_close(pieces, self.capacity - sum(len(p[3]) for p in pieces) // ID_BYTES)

    def _fill_or_close(self, pieces: list[tuple], room: int) -> None:
        if room > self.capacity * SMALL_GAP:
            self.gaps.append((pieces, room))
        else:
            self._close(pieces)

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            n = len(ids) // ID_BYTES
            self.rows.append((doc_id, start, n, total, self.next_id, offset, ids))
            offset += n
        self.next_id += 1

    def finish(self) -> None:
        """Join what unfinished bins hold and cut it into sequences without padding."""
        waiting = [p for k in sorted(self.bins) for p in self.bins[k]]
        waiting = (waiting + [p for pieces, _ in self.gaps for p in pieces])[::-1]
        left = sum(len(p[3]) for p in waiting) // ID_BYTES
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc_id, start, total, ids = waiting.pop()
                n = min(room, len(ids) // ID_BYTES)
                pieces.append((doc_id, start, total, ids[:n * ID_BYTES]))
                if n * ID_BYTES < len(ids):
                    waiting.append((doc_id, start + n, total, ids[n * ID_BYTES:]))
                room -= n
            self._close(pieces)
        self.bins.clear()
        self.gaps.clear()

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    ``tokenizer_file`` is a word-level BPE definition.  Each document's ids end
    in ``end_id``; a null or empty text is that id alone.  Returns one row per
    piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``tokens``
    (little-endian 32-bit ids).  A sequence shorter than ``capacity`` whose
    length isn't a power of two is to be padded by the reader.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, "
              "sequence_id long, offset long, tokens binary")
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    end = np.array([end_id], "<u4").tobytes()
    bound_batches(docs.sparkSession)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition.value)
        packer = Packer(TaskContext.get().partitionId() << 36, capacity)
        for part in batches:
            texts = [t or "" for t in part.column(1).to_pylist()]
            for doc_id, ids in zip(part.column(0).to_pylist(), encode(texts), strict=True):
                packer.add(doc_id, ids + end)
                if len(packer.rows) >= 2000:
                    yield batch(packer.take())
        packer.finish()
        if packer.rows:
            yield batch(packer.take())

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packing_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece lies, with the CRC-32 of its ids instead of the ids."""
    return pack_documents(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
