"""Secrets: three strict formats, and strings that dictionary-primed zstandard can't shrink.

A candidate is a long token near a word such as ``key`` or ``auth``.  The text
before it is compressed with and without the candidate, by a compressor primed
with common code and identifiers.  Names and paths add few bytes because they
repeat what the dictionary or the surrounding text holds; a random key adds
about as many bytes as it carries information, and is reported.  A private key
in PEM form is measured as a whole and reported line by line.
"""

from __future__ import annotations

import hashlib
import re

import zstandard
from pyspark.sql import DataFrame

from tidewater.llm.work import map_rows, overlap_test

#: Strict kinds in report order, then the kind of the measured strings.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# The look-behind stands after the first digit, which lets the search skip to hexadecimal digits.
HEX = re.compile(r"[0-9a-f](?<![0-9a-f]{2})[0-9a-f]{31,}+")

# '=' counts only as padding at the end, so that the name in name=value is context and not part of the candidate.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{18,}+={0,2}+")
CANDIDATE_CHARS = 20
SENSITIVE = re.compile(r"key|secret|token|passw|pwd|auth|bearer|credential|private|signature|session|cookie|salt", re.I | re.A)
#: A private key's heading and all that follows up to the next double hyphen.
PEM = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----((?:[^-]|-(?!-))*+)")
PEM_LINE = re.compile(r"^[\x20\t]*([A-Za-z0-9+/]+={0,2})[\x20\t\r]*$", re.M)
CONTEXT_CHARS = 64
SURROUNDING_CHARS = 512
#: Bytes that each character must add; random base-64 text carries 0.75, random hexadecimal 0.5.
NOVEL_BYTES = 0.45

#: Common code words and identifier parts that prime the compressor.
CODE_WORDS = """
import from return class function const static public private protected void string integer boolean float double
self this null none true false undefined async await yield lambda package interface extends implements override
getValue setValue getName setName toString valueOf hashCode isEmpty contains append remove insert update delete
request response header content-type application/json authorization user-agent accept-encoding cache-control
config configuration settings environment default_value max_length min_length timeout_seconds retry_count
created_at updated_at deleted_at user_id account_id session_id first_name last_name email_address phone_number
index_of length size count total average maximum minimum threshold parameter argument result error exception
https://www.example.com/ http://localhost:8080/ /usr/local/lib/ /home/user/ /var/log/ C:/Program Files/
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 aaaaaaaa 00000000 xxxxxxxx ======== -------- ________
public_key private_key secret_key access_token refresh_token client_secret password_hash api_key_name token_type
""".encode()

Span = tuple[int, int, int]  # start, place in KINDS, end


class Novelty:
    """Measures how many bytes a string adds to the text before it."""

    def __init__(self) -> None:
        primed = zstandard.ZstdCompressionDict(CODE_WORDS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(9, write_content_size=False, write_dict_id=False)
        primed.precompute_compress(compression_params=settings)
        self.size = zstandard.ZstdCompressor(dict_data=primed, compression_params=settings).compress

    def __call__(self, before: str, candidate: str) -> float:
        """Added bytes per character of ``candidate``."""
        prior = before.encode("utf-8", "surrogatepass")
        return (len(self.size(prior + candidate.encode())) - len(self.size(prior))) / len(candidate)


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict kinds: leftmost, not overlapping within a kind, failing matches dropped."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def private_key_spans(text: str, novelty: Novelty) -> list[Span]:
    """Every line of each private key in PEM form whose body can't be compressed."""
    found = []
    for block in PEM.finditer(text):
        lines = [m.span(1) for m in PEM_LINE.finditer(text, *block.span(1))]
        body = "".join(text[a:b] for a, b in lines)
        if len(body) >= CANDIDATE_CHARS and novelty(text[block.start():block.start(1)], body) >= NOVEL_BYTES:
            found += [(a, 3, b) for a, b in lines]
    return found


def novel_spans(text: str, strict: list[Span], novelty: Novelty) -> list[Span]:
    """Incompressible tokens in a sensitive context that no strict span overlaps."""
    strictly = overlap_test([(a, b) for a, _, b in strict])
    found = [s for s in private_key_spans(text, novelty) if not strictly(s[0], s[2])]
    known = overlap_test([(a, b) for a, _, b in found])
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if end - start < CANDIDATE_CHARS or not (re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])):
            continue
        if strictly(start, end) or known(start, end):
            continue
        if SENSITIVE.search(text, max(0, start - CONTEXT_CHARS), start) and (
                novelty(text[max(0, start - SURROUNDING_CHARS):start], m[0]) >= NOVEL_BYTES):
            found.append((start, 3, end))
    return found


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the strict kinds, their digest, and all spans of the whole text.

    A null text counts as empty and has no spans; rows that repeat are reported each.
    """
    def each(rows: dict[str, list]) -> dict[str, list]:
        novelty = Novelty()
        texts = [t or "" for t in rows["text"]]
        strict = [strict_spans(t) for t in texts]
        counts = {f"n_{KINDS[k]}": [sum(s[1] == k for s in spans) for spans in strict] for k in range(3)}
        return {"doc_id": rows["doc_id"], **counts,
                "base_sha256": [hashlib.sha256(as_text(s).encode()).hexdigest() for s in strict],
                "spans": [as_text(sorted(s + novel_spans(t, s, novelty))) for t, s in zip(texts, strict, strict=True)]}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), each,
                    f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
