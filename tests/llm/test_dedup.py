"""Exact and near duplicates against brute force, with odd rows."""

import hashlib
import random

import pytest
import xxhash

from pluvio.llm.common import join_ids
from pluvio.llm.components import components
from pluvio.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from pluvio.llm.simhash import close_fingerprints, drop_near_duplicates, fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, digest string, component string"
#: Extra columns whose names the operators use themselves; values are made up for the test.
TEXTS = ["a B c", "A b C", "", None, "É x", "é x", "a b c", "word " * 30_000, "word " * 30_000, " ", "a B c"]


def lowered(text):
    return (text or "").encode().lower()


def union_find(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(TEXTS)] + [(None, "a b c", "y", "z")], SCHEMA)


@pytest.mark.parametrize("digest", [None, lambda text: text[:1]])
def test_exact_duplicates_match_a_dictionary_of_texts(docs, digest):
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(lowered(t), []).append(i)
    found = exact_duplicates(docs, **({"digest": digest} if digest else {})).collect()
    expected = [
        (i, max(g), len(g), i == max(g), hashlib.sha256(k).hexdigest()) for k, g in groups.items() for i in g
    ]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_dropping_keeps_one_of_each_text_and_all_columns(docs):
    left = drop_exact_duplicates(docs)
    assert sorted(left.columns) == sorted(docs.columns)
    texts = [lowered(r.text) for r in left.where("doc_id IS NOT NULL").collect()]
    assert sorted(texts) == sorted({lowered(t) for t in TEXTS})


def test_a_row_stored_twice_is_kept_once(spark):
    rows = [(1, "a b"), (1, "A b"), (2, "c"), (3, "d"), (4, "d"), (4, "d"), (5, None), (5, ""), (None, "c"), (None, "c")]
    left = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 0, 1, 2, 4, 5]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).count() == near_duplicates(none).count() == 0


def simple_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    base = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(400)]
    texts = list(TEXTS)
    for _ in range(60):
        words = list(base)
        words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    prints = [simple_fingerprint(t) for t in texts]
    assert [fingerprint(t or "") % (1 << 64) for t in texts] == prints
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    roots = union_find(len(texts), links)
    found = near_duplicates(docs).collect()
    assert sorted(map(tuple, found)) == [(i, f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, roots))]
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(roots)


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("copies", [20, 150])
def test_links_join_close_fingerprints_in_small_and_crowded_buckets(spark, distance, copies):
    rng = random.Random(copies + distance)
    prints = {rng.getrandbits(64) for _ in range(30)}
    centre = rng.getrandbits(64)
    while len(prints) < 30 + copies:
        value = centre
        for _ in range(rng.randint(0, 4)):
            value ^= 1 << rng.randrange(20)
        prints.add(value)
    prints = sorted(prints)
    nodes = spark.createDataFrame(
        [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "node long, fingerprint long"
    )
    links = [tuple(r) for r in close_fingerprints(nodes, distance).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= distance for a, b in links)
    every = [
        (a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= distance
    ]
    assert union_find(len(prints), links) == union_find(len(prints), every)


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200), (None, 3), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200}


def test_id_joins_agree_with_and_without_broadcast(spark, docs):
    ids = spark.createDataFrame([(1,), (3,)], "doc_id long")
    for how in ("left_semi", "left_anti"):
        a, b = (join_ids(docs, ids, how, broadcast_rows=n).count() for n in (0, 10))
        assert a == b
