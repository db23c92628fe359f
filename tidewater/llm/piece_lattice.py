"""SentencePiece encoding and decoding over a lattice of pieces.

Every word is spread into its substrings of bounded length.  Those found in
the piece table are the edges of the word's lattice, and a fold over the end
positions picks the path.  For a byte-pair model the highest sum of scores is
not what the model means by its encoding, so the fold keeps, for each end
position, the one edge that stays apart from the edge before it when the model
merges the two by score; that path is exactly the model's encoding.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from tidewater.llm.work import map_rows

SPACE = "▁"
CACHED = 700_000
STRIDE = 64


class PieceLattice:
    """Encodes and decodes texts with the piece table of a byte-pair SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.pieces = [self.model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in ids if self.model.is_byte(i)}
        self.raw = [p.encode("utf-8") for p in self.pieces]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        plain = [i for i in ids if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        self.table = {self.pieces[i]: i for i in plain}
        self.score = {self.pieces[i]: self.model.get_score(i) for i in plain}
        #: Everything that a piece ends with, and whether it is a piece itself.
        self.endings = {p[n:]: p[n:] in self.table for p in self.table for n in range(len(p))}
        # Marks that no piece joins to a letter or digit may end a word, so that "end" and "end," share a lattice.
        joined = {c for p in self.table for pair in zip(p, p[1:]) if any(map(str.isalnum, pair)) for c in pair}
        marks = re.escape("".join(c for c in ".,;:!?|*#$%&" if c not in joined))
        self.split = re.compile(rf"{SPACE}+\w+(?=[{SPACE}{marks}]|$)|{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.words: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbouring parts by score, best first and leftmost among equals, until none is left."""
        parts = list(text)
        while True:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score),
                       default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def stays_apart(self, before: str, piece: str) -> bool:
        """Whether the model, given the two pieces' text alone, ends with these two pieces."""
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def path(self, word: str) -> list[str]:
        """The word's pieces, read from its end: each end position keeps the one edge that fits what is before it."""
        endings, apart = self.endings, self.apart
        last = {0: ""}

        def closing(end: int) -> str:
            start, edge = end - 1, word[end - 1:end]
            edges = [(start, edge)]  # a single character is always an edge, known or not
            while start and (known := endings.get(edge := word[start - 1:end])) is not None:
                start -= 1
                if known:
                    edges.append((start, edge))
            while edges:
                start, edge = edges.pop()
                before = last.get(start)
                if before is None:
                    before = closing(start)
                fits = apart.get((before, edge))
                if fits is None:
                    fits = apart[before, edge] = self.stays_apart(before, edge)
                if fits:
                    break
            last[end] = edge
            return edge

        for end in range(STRIDE, len(word), STRIDE):  # long words from the left, which bounds the recursion
            closing(end)
        path, end = [], len(word)
        while end:
            path.append(last.get(end) or closing(end))
            end -= len(path[-1])
        return path[::-1]

    def word_ids(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.path(word):
            known = self.table.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode("utf-8")]
        return np.array(ids, "<i4").tobytes()

    def encode(self, normalised: str) -> np.ndarray:
        """The ids of a whole normalised text, as the model's own encoder gives them."""
        words = self.split.findall(normalised)
        if len(self.words) > CACHED:
            self.words.clear()
        if len(self.apart) > 2 * CACHED:
            self.apart.clear()
        self.words.update({w: self.word_ids(w) for w in set(words).difference(self.words)})
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for, without the space that normalising puts first."""
        raw = b"".join(map(self.raw.__getitem__, ids.tolist()))
        return raw.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def _lattice(model: bytes) -> PieceLattice:
    """One piece table for all tasks of a Python worker."""
    return PieceLattice(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode the whole ``text`` of every row and decode it again.

    Returns ``doc_id``, ``ids``, ``n_ids`` and ``restored`` (whether decoding
    the ids gives the normalised text).  A null or empty text has no ids.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file

    def each(rows: dict[str, list]) -> dict[str, list]:
        lattice = _lattice(model.value)
        texts = [lattice.model.normalize(t or "") for t in rows["text"]]
        ids = [lattice.encode(t) for t in texts]
        return {"doc_id": rows["doc_id"], "ids": ids, "n_ids": [len(i) for i in ids],
                "restored": [lattice.decode(i) == t.replace(SPACE, " ").removeprefix(" ") for i, t in zip(ids, texts, strict=True)]}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), each, f"doc_id {kind}, ids array<int>, n_ids long, restored boolean")
