"""Duplicate and link operators against brute-force versions on small made-up tables."""
import itertools
import math
import re

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, neighbours, simhash
from tidewater.llm.components import connected_components
from tidewater.llm.simhash import close_pairs
from tidewater.llm.work import staged

DOCS = "doc_id long, text string, text_key string, keeper boolean"  # the last two clash with internal names
TEXTS = [
    (5, "one two  three\nfour", "en", True), (2, "one two three four", None, None), (9, "other text here", "de", False),
    (7, None, "en", True), (3, "", "en", True), (4, "one two three four", "fr", True), (4, "one two three four", "fr", True),
    (None, "other text here", "en", None), (11, "x " * 30_000, "en", True), (12, "x\t" * 30_000, "en", True), (13, "alone", "en", True)]


def groups_by_brute_force(pairs, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_exact_copies_match_brute_force(spark):
    docs = spark.createDataFrame(TEXTS, DOCS)
    clean = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    rows = exact_dedup.copy_report(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in rows) == sorted((t[0] is None, t[0]) for t in TEXTS)
    for row in rows:
        own = next(clean(t[1]) for t in TEXTS if t[0] == row.doc_id)
        same = [t[0] for t in TEXTS if clean(t[1]) == own]
        assert (row.keep_id, row.group_size) == (min(i for i in same if i is not None), len(same))
    assert sum(r.kept for r in rows) == len({clean(t[1]) for t in TEXTS})


@pytest.mark.parametrize("bitmap_rows", [1, 3, 1 << 18])
def test_bitmap_loses_no_suspected_text(spark, bitmap_rows):
    texts = spark.range(2000).select("id", F.xxhash64("id").alias("text_key"))
    found = {r.id for r in exact_dedup.among(texts, texts.where("id % 7 = 0"), bitmap_rows).collect()}
    assert found >= set(range(0, 2000, 7)) and (bitmap_rows < 4 or len(found) < 300)


def test_dropping_copies_keeps_columns_and_one_row_each(spark):
    docs = spark.createDataFrame(TEXTS, DOCS)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 9, 11, 13]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def fingerprint_by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b c d É", "a b c " * 50, "word " * 70_000])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text) % (1 << 64) == fingerprint_by_definition(text)


@pytest.mark.parametrize("long_list", [0, 64])
def test_close_fingerprints_are_linked(spark, long_list):
    base = [0x0123456789ABCDEF, 0x7FFFFFFF00000000, 0x00FF00FF00FF00FF]
    codes = {b ^ (1 << i) ^ (1 << j) for b in base for i, j in itertools.product((0, 9, 17, 33, 40, 62), repeat=2)} | {5, 1 << 40}
    near = {(a, b) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 2}
    found = {(min(r.a, r.b), max(r.a, r.b)) for r in close_pairs(
        spark.createDataFrame([(c,) for c in codes], "fp long"), long_list).collect()}
    assert found <= near
    assert groups_by_brute_force(found, codes) == groups_by_brute_force(near, codes)
    if long_list:
        assert found == near


def test_near_copies_keep_one_document_each(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(8, long, "en", True), (3, long + " end", "en", True), (3, long + " end", "en", True), (4, "a b c d", "en", None),
            (6, None, None, None), (1, "", "en", True)]
    docs = spark.createDataFrame(rows, DOCS)
    same = (simhash.fingerprint(rows[0][1]) ^ simhash.fingerprint(rows[1][1])).bit_count() <= 2
    kept = sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == ([1, 3, 4] if same else [1, 3, 4, 8])
    report = {r.doc_id: r for r in simhash.near_duplicate_report(docs).collect()}
    assert report[6].component_id == 1 and report[1].fingerprint == "0" * 16
    assert simhash.near_duplicate_report(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups_by_brute_force(links, {n for link in links for n in link})


def test_embedding_links_match_brute_force(spark):
    import random
    rng = random.Random(4)
    near = lambda v, s: [x + rng.gauss(0, s) for x in v]
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(60)]
    vectors = [(near(c, 0.05), n % 2) for n, c in enumerate(centres) for _ in range(n % 5 + 1)]
    vectors += [(near(centres[1], 0.02), 1) for _ in range(40)]  # more links than a neighbour list holds
    vectors += [(vectors[0][0], 0), ([0.0] * 16, 0), (None, 0), (vectors[0][0], None), ([float("nan")] * 16, 0), ([None] * 16, 0)]
    rows = [(i, v, label) for i, (v, label) in enumerate(vectors)]

    def cosine(a, b):
        dot = sum(x * y for x, y in zip(a, b))
        return dot / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    usable = [(i, v, k) for i, v, k in rows if v and k is not None and all(x is not None and x == x for x in v) and any(v)]
    links = [(a[0], b[0]) for a, b in itertools.combinations(usable, 2) if a[2] == b[2] and cosine(a[1], b[1]) >= 0.93]
    roots = groups_by_brute_force(links, [r[0] for r in rows])
    found = neighbours.link_report(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (sum(i in link for link in links), roots[i], roots[i] == i) for i, _, _ in rows}


def made_up_group(rng, centre, count, spread):
    return (centre + spread * rng.standard_normal((count, len(centre)))).tolist()


def test_dense_groups_with_links_between_them_are_one_component(spark):
    rng = np.random.default_rng(1)
    a, b = np.eye(32)[0], 0.95 * np.eye(32)[0] + math.sqrt(1 - 0.95 ** 2) * np.eye(32)[1]
    vectors = made_up_group(rng, a, 10, 0.005) + made_up_group(rng, b, 10, 0.005)
    found = neighbours.link_report(spark.createDataFrame(
        [(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(19, 0)}


def test_audit_goes_on_until_it_has_seen_rare_links(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((6000, 32))
    vectors[:150] = vectors[150:300] + 0.01 * rng.standard_normal((150, 32))
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>, label int")
    nodes = staged(neighbours.distinct_vectors(rows), "test-vectors")
    assert neighbours.audited_links(nodes, 0.93).select("a").distinct().count() >= neighbours.AUDITED


@pytest.mark.parametrize("bits", [0, 1, 7, 17, 24])
def test_tables_suffice_for_a_pair_at_the_threshold(bits):
    same_side = 1 - math.acos(0.93) / math.pi
    assert 1 - (1 - same_side ** bits) ** neighbours.table_count(bits, 0.93) >= 0.99


def test_large_blocks_are_mixed_differently(spark):
    rows = spark.range(1000).selectExpr("id as node", "explode(array(1L, 2L)) as block")
    chunks = {(r.block, r.node): r.chunk for r in neighbours._split(rows, "block", 250).collect()}
    assert len({(chunks[1, n], chunks[2, n]) for n in range(1000)}) == 16


def test_a_group_larger_than_a_block_stays_one_component(spark):
    vectors = made_up_group(np.random.default_rng(3), np.eye(32)[0], 20_000, 0.0001)
    found = neighbours.link_report(spark.createDataFrame(
        [(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(19_999, 0)}


@pytest.mark.parametrize("tile", [1, 30, 1000])
def test_links_are_counted_alike_in_tiles_of_any_size(spark, tile):
    rng = np.random.default_rng(5)
    vectors, copies = rng.standard_normal((90, 3)), rng.integers(1, 4, 90)
    near = neighbours.unit(vectors) @ neighbours.unit(vectors).T >= 0.93
    np.fill_diagonal(near, False)
    rows = [(i, i % 2, v, int(n)) for i, (v, n) in enumerate(zip(vectors.tolist(), copies, strict=True))]
    members = spark.createDataFrame(rows, "node long, component long, vector array<double>, copies long")
    near &= np.arange(90)[:, None] % 2 == np.arange(90) % 2
    found = {r.node: r.links for r in neighbours.count_links(members, 0.93, tile).collect()}
    assert found == dict(enumerate((near @ copies).tolist()))
