"""Personal data: wide candidate generators, boosted trees and calibrated thresholds.

Four strict formats (email, IP address, payment card, phone with country code)
are always reported.  Beyond them, generators with high recall propose spans
that strict formats miss, such as ``name (at) host dot org`` or a phone number
without a country code.  Boosted trees judge each proposal by its format and
the words before it, and a threshold calibrated for few false alarms decides.
The trees learn from examples rendered here, so no real personal data is needed.
"""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.work import bound_batches, map_rows, overlap_test

#: Strict kinds first, in report order; then the kinds of the judged proposals.
KINDS = ("email", "ip", "card", "phone", "hidden_email", "local_phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
# The look-behinds stand after the first digit, which lets the search skip to digits.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

HIDDEN_EMAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]{1,64}+)(?:\x20?[\[({]\x20?(?:at|@)\x20?[\])}]\x20?|\x20at\x20)"
    r"([A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[({]\x20?dot\x20?[\])}]\x20?|\x20dot\x20)[A-Za-z0-9-]{2,63}){1,4})", re.I | re.A)
HIDDEN_AT = re.compile(r"[\[({]\x20?(?:at|@)|\x20at\x20", re.I)
# Any run of 6 to 15 digits, in groups or not, that is no part of a longer number or word.
LOCAL_PHONE = re.compile(r"[(0-9](?<![\w.(+-][(0-9])(?:[\x20()./-]{0,3}[0-9]){5,14}(?![\w-])")
CONTACT = re.compile(r"\b(?:tel|telephone|phone|call|fax|mobile|cell|dial|ring|text me|whatsapp|sms|mail|e-mail|email|contact|write|reach)\b", re.I)
COUNTED = re.compile(r"\b(?:order|invoice|item|version|page|pages|date|total|price|code|ref|part|room|row|id|no|between|from)\b", re.I)
BEFORE_CHARS = 40

Span = tuple[int, int, int]  # start, place in KINDS, end


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Each '@' with the longest local part before it and a dotted domain after it."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    return found


def strict_spans(text: str) -> list[Span]:
    """Spans of the four strict kinds: leftmost, not overlapping within a kind, failing matches dropped."""
    found = _emails(text)
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def proposals(text: str) -> list[Span]:
    """Overlapping candidate spans that the strict formats don't cover."""
    found = [(m.start(), 4, m.end()) for m in HIDDEN_EMAIL.finditer(text)] if HIDDEN_AT.search(text) else []
    return found + [(m.start(), 5, m.end()) for m in LOCAL_PHONE.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format of the span and hints from its context."""
    start, kind, end = span
    inside, before = text[start:end], text[max(0, start - BEFORE_CHARS):start]
    groups = [len(g) for g in re.findall("[0-9]+", inside)] + [0] * 4
    near, far = CONTACT.search(before), COUNTED.search(before)
    return [
        kind, end - start, sum(groups), *groups[:4], sum(g > 0 for g in groups), inside.count("-"), inside.count("."),
        inside.count(" "), inside.count("/"), "(" in inside, len(set(re.findall(r"[^\w]", inside))),
        near is not None, far is not None, before.rstrip()[-1:] in tuple("$€£=#:"), before.count("|"),
        len(re.findall("[0-9]", before)), len(re.findall("dot", inside, re.I)),
        sum(c in "[({" for c in inside), inside.startswith("0"),
    ]


class BoostedTrees:
    """Gradient-boosted trees of depth three for a 0/1 target."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3, depth: int = 3) -> None:
        self.rate, self.trees = rate, []
        margin = np.zeros(len(y))
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            tree = self._grow(x, y - p, p * (1 - p), depth)
            self.trees.append(tree)
            margin += rate * np.array([self._leaf(tree, row) for row in x])

    def _grow(self, x: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int) -> float | tuple:
        gain = lambda part: slope[part].sum() ** 2 / (bend[part].sum() + 1)
        every, best = np.ones(len(x), bool), None
        for column in range(x.shape[1]) if depth else ():
            for cut in np.unique(x[:, column])[:-1]:
                low = x[:, column] <= cut
                worth = gain(low) + gain(~low) - gain(every)
                if worth > 1e-3 and (best is None or worth > best[0]):
                    best = worth, column, float(cut), low
        if best is None:
            return float(slope.sum() / (bend.sum() + 1))
        _, column, cut, low = best
        return (column, cut, self._grow(x[low], slope[low], bend[low], depth - 1),
                self._grow(x[~low], slope[~low], bend[~low], depth - 1))

    @staticmethod
    def _leaf(tree: float | tuple, row: np.ndarray | list[float]) -> float:
        while isinstance(tree, tuple):
            tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
        return tree

    def score(self, row: np.ndarray | list[float]) -> float:
        return float(1 / (1 + np.exp(-self.rate * sum(self._leaf(t, row) for t in self.trees))))


def rendered_examples(count: int, seed: int) -> list[tuple[str, int]]:
    """Texts with one candidate each, and whether it is personal data. All of them are made up."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstuw") for _ in range(rng.randint(3, 9)))
    prose = lambda: " ".join(word() for _ in range(rng.randint(0, 6)))
    contact = lambda: rng.choice(["call", "tel", "phone:", "my mobile is", "fax", "reach me at", "contact", "dial"])
    counted = lambda: rng.choice(["order", "invoice no", "version", "pages", "date", "total", "code", "from", "part", "item", ""])

    def personal() -> str:
        if rng.random() < 0.4:
            a, b = rng.choice([("(at)", "dot"), ("[at]", "[dot]"), ("(at)", "."), ("[at]", "."), ("{at}", "dot"), ("at", "dot"), ("at", "dot")])
            gap = "" if b == "." else " "
            return f"{prose()} {word()} {a} {word()}{gap}{b}{gap}{rng.choice(['com', 'org', 'net', 'de', 'fr'])}"
        s = rng.choice("-. ")
        shape = rng.choice([
            f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}{s}{number(3)}{s}{number(4)}",  # North America
            f"{number(3)}{s}{number(4)}", number(10), number(7),
            f"0{number(2)} {number(7)}", f"0{number(3)}/{number(6)}", f"0{number(4)} {number(6)}",  # Germany, Britain
            f"0{number(1)}{s}{number(2)}{s}{number(2)}{s}{number(2)}{s}{number(2)}",  # France
            f"{number(3)} {number(3)} {number(3)}", f"{number(2)} {number(2)} {number(2)} {number(2)}",  # Spain, Denmark
            f"0{number(1)}-{number(4)}-{number(4)}", f"{number(5)} {number(5)}", f"0{number(10)}"])  # Japan, India
        return f"{prose()} {contact()} {shape}"

    def ordinary() -> str:
        if rng.random() < 0.15:
            return rng.choice([f"{prose()} {word()} (at) {word()} {word()}.{word()}", f"{prose()} {word()} at {word()}.{word()} {word()}"])
        s = rng.choice("-./ ")
        shape = rng.choice([
            f"20{number(2)}{s}{number(2)}{s}{number(2)}", f"{number(2)}{s}{number(2)}{s}{number(4)}", f"{number(3)} {number(3)} {number(3)}",
            f"{number(4)}-{number(4)}-{number(4)}", f"{number(2)} {number(2)} {number(2)} {number(2)}", f"{number(3)}{s}{number(3)}{s}{number(4)}",
            number(rng.randint(6, 12)), f"{number(3)}{s}{number(4)}", f"{number(5)} {number(5)}", f"0{number(rng.randint(6, 10))}"])
        return f"{prose()} {counted()} {shape}"

    return [(personal(), 1) if i % 2 else (ordinary(), 0) for i in range(count)]


@lru_cache(maxsize=1)
def trained_judge(examples: int = 1600, precision: float = 0.99) -> tuple[BoostedTrees, float]:
    """The trees, and the lowest threshold that keeps ``precision`` on examples they have not seen."""
    def table(seed: int) -> tuple[np.ndarray, np.ndarray]:
        rows = [(features(t, s), y) for t, y in rendered_examples(examples, seed) for s in proposals(t)[:1]]
        return np.array([r for r, _ in rows], float), np.array([y for _, y in rows], float)

    trees = BoostedTrees(*table(1))
    x, y = table(2)
    scores = np.array([trees.score(r) for r in x])
    good = [t for t in np.unique(scores) if t >= 0.5 and y[scores >= t].mean() >= precision]
    return trees, float(min(good, default=1.1))


def find_spans(text: str | None, judge: tuple[BoostedTrees, float]) -> tuple[list[Span], list[Span]]:
    """(strict spans, all spans) of a whole text, by start and kind; a null text has none."""
    text = text or ""
    strict, (trees, threshold) = strict_spans(text), judge
    known = overlap_test([(a, b) for a, _, b in strict])
    extra = [s for s in proposals(text) if not known(s[0], s[2])
             and trees.score(features(text, s)) >= threshold]
    return strict, sorted(strict + extra)


def redact(text: str | None, judge: tuple[BoostedTrees, float]) -> str | None:
    """Replace every span by its kind in brackets; overlapping spans become one, named by the first."""
    if not text:
        return text
    out, done = [], 0
    for start, kind, end in find_spans(text, judge)[1]:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def as_text(spans: list[Span], kinds: tuple[str, ...] = KINDS) -> str:
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the strict kinds, their digest, and all spans."""
    judge = trained_judge()

    def each(rows: dict[str, list]) -> dict[str, list]:
        found = [find_spans(t, judge) for t in rows["text"]]
        counts = {f"n_{KINDS[k]}": [sum(s[1] == k for s in strict) for strict, _ in found] for k in range(4)}
        return {"doc_id": rows["doc_id"], **counts, "spans": [as_text(every) for _, every in found],
                "base_sha256": [hashlib.sha256(as_text(strict).encode()).hexdigest() for strict, _ in found]}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), each,
                    f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``n_chars``, if there, follows the new text."""
    judge = trained_judge()
    bound_batches(docs.sparkSession)
    clean = F.pandas_udf(lambda texts: pd.Series([redact(t, judge) for t in texts], dtype=object), "string")
    out = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
