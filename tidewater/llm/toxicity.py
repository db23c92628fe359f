"""Toxicity by compression distance: two zstandard dictionaries, compared window by window.

The ordinary dictionary holds ordinary text.  The toxic one holds the same
text followed by the words that set toxic documents apart: those that many
toxic and few ordinary documents contain.  A
window of words that the toxic dictionary compresses to fewer bytes therefore
resembles toxic text.  How many bytes saved, in how many windows, make a
document toxic is calibrated on labelled rows that the dictionaries have not
seen.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.work import map_rows

WINDOW_WORDS = 4
#: Likelihood ratio from which a word's preference for toxic documents isn't chance.
EVIDENCE = 25
#: Log odds by which a telling word prefers toxic documents (20 to 1).
ODDS = 3.0
ORDINARY_BYTES = 2_000
TOXIC_WORDS = 2000
#: zstandard does not search the last bytes of its input, so each window ends in as many spaces.
PAD = b" " * 12
#: Matches shorter than this are chance.
MIN_MATCH = 6
#: Bytes that a window must save to count as a hit.
STEPS = (2, 4, 5, 6)
MARKS = bytes(b for b in range(128) if not chr(b).isalnum())


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").split()


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights that turn window savings into a score."""
    ordinary: bytes
    toxic: bytes
    weights: list[float] = field(default_factory=list)
    _compressors: tuple | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def savings(self, text: str | None) -> np.ndarray:
        """Bytes that the toxic dictionary saves in each window of the whole text."""
        if self._compressors is None:
            self._compressors = tuple(_compressor(d) for d in (self.ordinary, self.toxic))
        plain, toxic = (c.compress for c in self._compressors)
        words = _words(text or "")
        windows = [b" " + b" ".join(words[i:i + WINDOW_WORDS]) + PAD for i in range(0, len(words), WINDOW_WORDS)]
        return np.array([len(plain(w)) - len(toxic(w)) for w in windows], np.int32)

    def features(self, text: str | None) -> list[float]:
        saved = self.savings(text)
        hits = [float(np.log1p((saved >= s).sum())) for s in STEPS]
        return [1.0, float(min(saved.max(initial=0), 12)) / 4, *hits, float(np.log1p(len(saved)))]

    def score(self, text: str | None) -> float:
        """Likelihood (0 to 1) that the text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.features(text), self.weights), -30, 30))))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=3, min_match=MIN_MATCH, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_dict_id=False)
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=settings)


def _without_near_copies(texts: list[str]) -> list[str]:
    """One text of each group of near copies, whose shared wording would look telling.

    Texts count as near copies when one of four minimum hashes over their
    three-word shingles is equal.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for text in texts:
        words = text.lower().split()
        shingles = [" ".join(words[i:i + 3]).encode("utf-8", "surrogatepass") for i in range(max(1, len(words) - 2))]
        marks = {(seed, min(xxhash.xxh64_intdigest(s, seed) for s in shingles)) for seed in range(4)}
        if not marks & seen:
            kept.append(text)
        seen |= marks
    return kept


def _dictionaries(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    toxic, ordinary = _without_near_copies(toxic), _without_near_copies(ordinary)
    share = max(64, ORDINARY_BYTES // max(1, len(ordinary)))
    base = b"".join(b" ".join(_words(t))[:share] + b" " for t in ordinary)[:ORDINARY_BYTES] or b"ordinary text"
    in_toxic, in_ordinary = (Counter(w for t in texts for w in {w.strip(MARKS) for w in _words(t)})
                             for texts in (toxic, ordinary))
    n, m = len(toxic), len(ordinary)
    telling = []
    for word, k in in_toxic.items():
        j = in_ordinary[word]
        odds = math.log((k + 0.5) * (m + 1) / ((n + 1) * (j + 0.5)))
        evidence = 2 * (k * math.log(k * (n + m) / ((k + j) * n)) + (j and j * math.log(j * (n + m) / ((k + j) * m))))
        if odds > ODDS and evidence > EVIDENCE:
            telling.append((evidence, word))
    telling = sorted(telling)[-TOXIC_WORDS:]  # zstandard reaches the end of a dictionary most cheaply
    return ToxicityModel(base, base + b"".join(b" %s " % w for _, w in telling))


def _fit_weights(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> list[float]:
    """Logistic regression by Newton's method; a small penalty keeps it finite."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return w.tolist()


def train(rows: list[tuple[str, int]]) -> ToxicityModel:
    """Train on (text, toxic 0/1) rows.

    Each half of the rows is measured with dictionaries from the other half;
    these measurements calibrate the score.  The final dictionaries use all
    rows.  Without rows of both kinds, every text scores the share of toxic rows.
    """
    rows = [(t or "", int(y)) for t, y in rows]
    halves = [[r for r in rows if zlib.crc32(r[0].encode("utf-8", "surrogatepass")) % 2 == h] for h in (0, 1)]
    split = lambda part: ([t for t, y in part if y], [t for t, y in part if not y])
    if not all(all(split(h)) for h in halves):
        share = (sum(y for _, y in rows) + 0.5) / (len(rows) + 1) if rows else 0.01
        width = 3 + len(STEPS)
        return ToxicityModel(b"ordinary text", b"ordinary text", [float(np.log(share / (1 - share)))] + [0.0] * (width - 1))
    x, y = [], []
    for learn, measure in (halves, halves[::-1]):
        model = _dictionaries(*split(learn))
        x += [model.features(t) for t, _ in measure]
        y += [label for _, label in measure]
    final = _dictionaries(*split(rows))
    final.weights = _fit_weights(np.array(x), np.array(y, float))
    return final


def held_out(doc_id):
    """True for the fifth of the ids that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2000,
                    max_chars: int = 20_000) -> list[tuple[str, int]]:
    """At most ``rows_per_class`` toxic and as many ordinary training rows.

    Drawn by hash from the labelled ids outside the held-out fifth; longer
    texts than ``max_chars`` are passed over, so the sample's size is bounded.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    pick = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
            for kind in (0, 1)]
    ids = F.broadcast(pick[0].union(pick[1]))  # at most twice rows_per_class ids
    found = docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(ids, "doc_id")
    found = found.dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "toxic")
    return [(r.text, r.toxic) for r in found.collect()]


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row and whole text; null texts count as empty."""
    def each(rows: dict[str, list]) -> dict[str, list]:
        return {"doc_id": rows["doc_id"], "score": [model.score(t) for t in rows["text"]]}

    return map_rows(docs.select("doc_id", "text"), each, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; columns stay as they are."""
    toxic = F.pandas_udf(lambda texts: texts.map(model.score), "double")
    return docs.where(toxic(F.coalesce("text", F.lit(""))) < threshold)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document, with a model trained on ``labels``."""
    model = train(labelled_sample(docs, labels))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
