"""Quality, toxicity, URL reputation, neighbours and passages on small made-up rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pluvio.llm import neighbours
from pluvio.llm.neighbours import nearest
from pluvio.llm.quality import quality_scores
from pluvio.llm.substring_dedup import deduplicated_texts, drop_repeated_passages, tune_bands
from pluvio.llm.toxicity import drop_toxic, fit_toxicity, toxicity_scores, words_of
from pluvio.llm.url_reputation import judge_urls, keep_allowed

RNG = random.Random(7)
WORDS = ["".join(RNG.choice("aeioubcdlmnprst") for _ in range(RNG.randint(2, 9))) for _ in range(2000)]
INSULTS = ["nitwit", "blockhead", "dimwit"]


def prose(rng, n=80):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def test_quality_is_learned_from_good_documents_alone(spark):
    rng = random.Random(1)
    good = [prose(rng) for _ in range(300)]
    junk = [" ".join(w.upper() + "!!" for w in prose(rng).split()) for _ in range(100)]
    rows = list(enumerate(good + junk)) + [(900, None), (901, ""), (902, "Word " * 50_000), (None, "x")]
    docs = spark.createDataFrame([(i, t, 0.0, "x") for i, t in rows], "doc_id long, text string, score double, features string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 150)], "doc_id long")
    scores = dict(map(tuple, quality_scores(docs, trusted).collect()))
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    right = sum(scores[i] >= 0.3 for i in range(150, 300)) + sum(scores[i] < 0.3 for i in range(300, 400))
    assert right >= 240
    assert {r.score for r in quality_scores(docs, trusted.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), trusted).count() == 0


def test_toxic_words_are_found_with_gaps_and_inserted_letters(spark):
    rng = random.Random(2)
    rows = []
    for i in range(240):
        words = prose(rng).split()
        if i % 3 == 0:
            for w in rng.sample(INSULTS, 2):
                words.insert(rng.randrange(len(words)), w)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    changed = ["n i t w i t and d i m w i t", "you nittwit and blockkhead", "blo.ckhead, dim-wit!"]
    tests = [(1000 + i, prose(rng) + " " + t) for i, t in enumerate(changed)] + [(2000, None), (2001, ""), (2002, prose(rng, 40_000))]
    columns = "doc_id long, text string, toxic int"
    docs = spark.createDataFrame([(i, t, None) for i, t, _ in rows] + [(i, t, 5) for i, t in tests], columns)
    model = fit_toxicity(docs, spark.createDataFrame([(i, y) for i, _, y in rows[:180]], "doc_id long, toxic int"))
    scores = dict(map(tuple, toxicity_scores(docs, model).collect()))
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows[180:])
    assert all(scores[1000 + i] >= 0.5 for i in range(3)) and all(scores[i] < 0.5 for i in (2000, 2001, 2002))
    left = drop_toxic(docs, model)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, s in scores.items() if s < 0.5}
    assert fit_toxicity(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int")) is None


@pytest.mark.parametrize("mark", [" ", ".", "-", "_", "*"])
def test_spelled_out_words_are_joined_in_any_text(mark):
    for word in ("nitwit", "oooo", "kill"):
        for text in ("you {} there", "you {}!", "({}), they said", "{}"):
            assert word in words_of(text.format(mark.join(word)))


def test_urls_follow_the_longest_rule_and_else_their_hosts(spark):
    urls = [
        ("http://a.Example.ORG/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12?q=/x", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://b.org/x#y", "b.org", "/x", "org/", "allow"),
        ("http://b.org", "b.org", "", None, None),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x.com/fr/", "", "", None, None), (None, "", "", None, None), ("://", "", "", None, None), ("http://good.org?x", "good.org", "", None, "allow"),
        ("http://É.com/fr/?a", "É.com", "/fr/", "com/fr/", "allow"),
    ] + [("http://bad.com/de/" + str(i), "bad.com", "/de/" + str(i), "com/de/", "block") for i in range(60)]
    urls += [("http://good.org/" + str(i), "good.org", "/" + str(i), "org/", "allow") for i in range(60)]
    urls += [("http://bad.com/en/", "bad.com", "/en/", None, "block")]
    pages = spark.createDataFrame([(i, u[0], "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(found) == len(urls)
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert verdict in (None, found[i].verdict)
    assert {r.page_id for r in keep_allowed(pages).collect()} == {i for i, r in found.items() if r.verdict == "allow"}
    assert judge_urls(pages.limit(0)).count() == 0


def test_neighbours_reach_nine_tenths_of_the_exact_ones(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 24)) * draw.uniform(0.5, 1, size=(1500, 1))
    vectors[200:260] = vectors[200]
    rows = [(i, v.astype(np.float32).tolist(), i) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5001, [0.0] * 24, 1), (5002, [float("nan")] * 24, 1), (5003, [None] * 24, 1), (5004, [1.0], 1), (None, [1.0] * 24, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score long")
    found = nearest(table, table.where("vec_id % 20 = 0 OR vec_id > 4999")).collect()
    kept = np.array([v for _, v, _ in rows], np.float32).astype(float)
    exact, right = {}, 0
    for q in range(0, 1500, 20):
        scores = kept @ kept[q]
        exact[q] = sorted((i for i in range(1500) if i != q), key=lambda i: (-scores[i], i))[:20]
    results = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        results.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(kept[r.query_id] @ kept[r.vec_id], abs=1e-9)
    assert results.keys() == exact.keys() and all(len(v) == 20 for v in results.values())
    assert sum(len({*results[q]} & {*exact[q]}) for q in exact) >= 0.9 * 20 * len(exact)
    assert results[200] == exact[200] and results[220] == exact[220]
    finer = {(r.query_id, r.vec_id) for r in nearest(table, table.where("vec_id % 20 = 0"), functions=4).collect()}
    assert sum((q, i) in finer for q in exact for i in exact[q]) >= 0.9 * 20 * len(exact)
    few = table.where("vec_id < 5")
    assert nearest(few, few).count() == 20 and nearest(table.limit(0), few.limit(0)).count() == 0


def test_a_task_keeps_the_best_of_each_query(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-2, 3, size=(60, 3)).astype(float)
    blocks = [rng.choice(60, size=size, replace=False) for size in (1, 2, 9, 30, 30, 30)]
    schema = pa.schema([(c, pa.list_(t)) for c, t in (("queries", pa.int64()), ("asked", pa.list_(pa.float64())),
                                                      ("nodes", pa.int64()), ("vectors", pa.list_(pa.float64())))])
    pairs = [{"queries": q, "asked": vectors[q].tolist(), "nodes": b, "vectors": vectors[b].tolist()}
             for b in blocks for q in ([3, 5, 7], [5, 8])]
    batches = [pa.RecordBatch.from_pylist(pairs[i : i + 5], schema=schema) for i in range(0, len(pairs), 5)]
    seen = sorted({int(i) for b in blocks for i in b})
    exact = {q: sorted((-float(vectors[q] @ vectors[i]), i) for i in seen)[:4] for q in (3, 5, 7, 8)}
    for held, rows in ((neighbours.HELD, 16), (40, 16), (10, None)):
        monkeypatch.setattr(neighbours, "HELD", held)
        found = [tuple(r.values()) for batch in neighbours._best(batches, 4) for r in batch.to_pylist()]
        assert rows is None or len(found) == rows
        for q, best in exact.items():
            assert sorted({(-score, node) for query, node, score in found if query == q})[:4] == best


def test_repeated_passages_are_cut_everywhere_but_once(spark):
    rng = random.Random(4)
    shared = [prose(rng, 60) for _ in range(4)]
    edited = shared[1].split()
    edited[30] = "other"
    rows = [(i, "\n".join([prose(rng, 70), shared[i % 3], "Short line."]), "x", 1) for i in range(30)]
    rows += [(50, "\n".join([" ".join(edited), shared[3], shared[3], ""]), "x", 1), (51, None, "x", 1), (52, "", "x", 1)]
    rows += [(53, prose(rng, 40_000), "x", 1), (None, shared[0], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string, kept_in int")
    found = {r.doc_id: r for r in deduplicated_texts(docs).collect()}
    assert len(found) == 34
    for i, text, *_ in rows[:30]:
        lines = text.split("\n")
        assert found[i].text == (text if i < 3 else "\n".join([lines[0], lines[2]]))
        assert found[i].kept_in == (None if i < 3 else [i % 3])
    assert found[50].text == shared[3] + "\n" and found[50].kept_in == [1, 50] and found[50].passages_cut == 2
    assert found[53].passages_cut == 0 and found[51].text == ""
    left = drop_repeated_passages(docs)
    assert left.columns == docs.columns and left.count() == len(rows)
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_bands_find_similar_pairs_and_few_others():
    bands, rows = tune_bands(0.8)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99 and 1 - (1 - 0.3**rows) ** bands <= 0.05
