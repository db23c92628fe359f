"""Ranked search, token alignment and line rules against plain versions; all texts are made up for the tests."""
import bisect
import itertools
import math
import os
import random
import re
from collections import Counter

import pytest

from tidewater.llm import alignment, line_rules, ranked_search

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(count, seed):
    rng = random.Random(seed)
    words = ["Tide", "tide", "café", "CAFÉ", "x9", "a", "the", "the", "the", "river's", "mud-flat", "Ünder", "42", "!", "|"]
    return [" ".join(rng.choice(words) + rng.choice(["", "", ".", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(count)]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_definition(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    documents, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            norm = 50 + 50 * sum(c.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("width", [3, ranked_search.WIDTH])
def test_search_equals_scoring_every_document(spark, monkeypatch, width):
    monkeypatch.setattr(ranked_search, "WIDTH", width)  # three coordinates make nearly every bound too high
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 3)
    texts = [*made_up_texts(150, 1), None, "", "tide " * 50_000]
    docs = [*enumerate(texts), (None, texts[0]), (3, texts[3])]
    items = [(1, "the tide, 42"), (2, "CAFÉ café"), (3, None), (4, "unknown"), (5, "river the a x9 flat"), (None, "mud")]
    found = ranked_search.best_documents(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, ranked_by_definition(docs, items, 7)))


def test_search_of_nothing_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "tide")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "tide")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


def test_stretches_and_groups_cover_both_lists():
    rng = random.Random(5)
    for _ in range(500):
        a, b = (sorted({*rng.sample(range(1, 40), rng.randint(0, 30)), 40}) for _ in range(2))
        spans = list(alignment.shared_groups(a, b))
        groups = []
        for i, i_end, j, j_end, single in spans:
            groups += [([x], [y]) for x, y in zip(a[i:i_end], b[j:j_end], strict=True)] if single else [(a[i:i_end], b[j:j_end])]
        assert [x for g, _ in groups for x in g] == a and [y for _, g in groups for y in g] == b
        assert [g[-1] for g, _ in groups] == [g[-1] for _, g in groups] == sorted(set(a) & set(b))


@needs_tokenizers
@pytest.mark.parametrize("frequent", [5, 1_000_000])
def test_alignment_equals_its_definition(spark, frequent):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    files = [os.path.join(TOKENIZERS, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    plain, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    plain.encode_special_tokens = True
    with open(files[0], encoding="utf-8") as first, open(files[1], "rb") as second:
        raw = alignment.Tokenizers(first.read(), second.read()).raw
    texts = [*made_up_texts(80, 2), None, "", "a▁b", "<|endoftext|> </s>  中文 😀", "aaa" * 3000 + "b", " " * 500]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string").repartition(3)
    expected, holding = {}, Counter()
    for i, text in enumerate(texts):
        ids = [plain.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        if text and "▁" in text:  # doesn't come back byte for byte
            ids = [[], []]
        ends = [list(itertools.accumulate(len(r[x]) for x in own)) for r, own in zip(raw, ids)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in cuts]
        for side in (0, 1):
            for end, x in zip(ends[side], ids[side]):
                groups[bisect.bisect_left(cuts, end)][side].append(x)
        links = Counter((x, y) for a, b in groups for x in a for y in b)
        holding.update(links.keys() if i else [*links, *links])  # the first text is there twice
        expected[i] = ids, groups, links
    most = {}
    for (a, _), n in holding.items():
        most[a] = max(n, most.get(a, 0))
    stored = alignment.staged(alignment.align_documents(docs, *files), "test-aligned")
    rows = [r for r in alignment.link_strength(stored, frequent).collect() if r.doc_id is not None]
    assert len(rows) == len(texts)
    for r in rows:
        ids, groups, links = expected[r.doc_id]
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) == (
            len(ids[0]), len(ids[1]), len(groups), sum(links.values()),
            sum(n for p, n in links.items() if holding[p] == most[p[0]]), sum(n * holding[p] for p, n in links.items()))


@needs_tokenizers
def test_alignment_of_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_report(docs, *(os.path.join(TOKENIZERS, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))).count() == 0


def test_quality_measures_equal_their_definitions(spark):
    texts = [*made_up_texts(200, 3), None, "", " \n\x0b ", "a b a b a b a", "one two three\none two three\n\n one", "word " * 60_000]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    rows = {r.doc_id: r for r in line_rules.quality_report(docs).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + k for at, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


PROSE = "\n".join(" ".join(f"word{n * i}" for n in range(3, 15)) + " ends here." for i in range(1, 9))


@pytest.mark.parametrize("line", [
    "Home | News | Weather | Contact", "*** %%% $$$ buy *** now", "HURRY!! ONLY!! TODAY!! BUY!!", "Read more.",
    "We use cookies, see our privacy policy.", "an unfinished heading"])
def test_failing_lines_go_and_the_prose_stays(spark, line):
    docs = spark.createDataFrame(
        [(1, f"{PROSE}\n{line}", "x"), (2, "\n".join([line] * 3 + [f"{line} {i}" for i in range(30)]), "x"), (3, None, "x")],
        "doc_id long, text string, found string")
    assert [tuple(r) for r in line_rules.clean_documents(docs).collect()] == [(1, PROSE, "x")]
    assert line_rules.clean_documents(docs.limit(0)).count() == 0
