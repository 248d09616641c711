"""Benchmark passages against a window-by-window search."""

import random
import re

import pytest

from pluvio.llm.decontamination import benchmark_passages, covered_words, drop_contaminated, words_of

DOCS = "doc_id long, text string, items string, n_words string"


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, length=10):
    words = plain_words(text)
    hit, found = set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        for at in range(max(1, len(own) - length + 1)) if own and item is not None else ():
            window = own[at : at + length]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(6)
    vocabulary = ["a", "B", "c7", "é", "Été", "x", "the", "日本", " ", "z"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "_ "]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 40]))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "?!"), (None, "a b"), (23, items[0][1]), (24, text(600)), (5, "x x x x x x x x x x x")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)]
    for i in range(60, 120):
        passage = rng.choice(items)[1] or ""
        docs.append((i, text(rng.randint(0, 9)) + passage.upper().replace("É", "é").replace("ÉTÉ", "Été") + " " + text(5)))
    docs += [(120, None), (121, ""), (122, "x " * 500), (122, items[24][1])]
    return docs, items


@pytest.mark.parametrize("at_once", [400, 2])
def test_passages_match_a_search_for_every_window(spark, tables, at_once):
    docs, items = tables
    table = spark.createDataFrame([(*d, "own", "own") for d in docs + [(None, "a b")]], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_passages(table, benchmark, pieces_at_once=at_once)
    rows = found.select("doc_id", "n_words", covered_words("passages"), "items").collect()
    searched = [(i, *expected(text, items)) for i, text in docs]
    assert sorted(map(tuple, rows)) == sorted(searched)
    texts = dict(docs[:-2])
    for r in found.where("doc_id < 122").collect():
        words = words_of(texts[r.doc_id] or "")
        for p in r.passages:
            assert words_of(texts[r.doc_id][p.start : p.end]) == words[p.first_word : p.end_word]
    clean = {i for i, _, _, hit in searched if not hit}
    left = drop_contaminated(table, benchmark)
    assert left.columns == table.columns and {r.doc_id for r in left.collect()} == clean | {None}


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0][:5], "doc_id long, text string")
    none = docs.where("false")
    items = none.withColumnRenamed("doc_id", "item_id")
    assert benchmark_passages(none, items).count() == 0
    assert {len(r.passages) for r in benchmark_passages(docs, items).collect()} == {0}
