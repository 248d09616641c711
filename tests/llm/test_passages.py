"""Repeated passages against a comparison of all pairs."""

import random

import pytest

from pluvio.llm import substring_dedup
from pluvio.llm.substring_dedup import deduplicated_texts, long_paragraphs, repeated_passages, shingle_hashes
from pluvio.llm.word_runs import repeated_runs, word_hashes


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_hashes_stand_for_distinct_shingles():
    for text in ("", "one", "a b c d e f", "a a a a a a a a", "A b c D e " * 30):
        assert len(shingle_hashes(text, 5)) == len(shingles(text))
    assert set(shingle_hashes("x a b c d e", 5)) & set(shingle_hashes("A B C D E y", 5))


@pytest.mark.parametrize("changes,block", [(2, 256), (6, 256), (6, 8)])
def test_crowded_groups_give_the_clusters_of_all_pairs(spark, monkeypatch, changes, block):
    monkeypatch.setattr(substring_dedup, "BLOCK", block)
    rng = random.Random(changes)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = []
    for _ in range(90):
        words = list(base)
        for _ in range(rng.randint(0, changes)):
            words[rng.randrange(len(words))] = rng.choice("abc")
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.kept_in for r in repeated_passages(docs).collect()}
    assert found == {i: r for i, r in enumerate(root) if i != r}


def test_passages_inside_lines_and_across_lines_are_cut(spark):
    rng = random.Random(8)

    def words(n):
        return " ".join(f"w{rng.randrange(10_000)}" for _ in range(n))

    inner, spread, short = words(52), [words(20), words(19), words(20)], words(49)
    starts, ends = [words(90) for _ in range(6)], [words(80) for _ in range(6)]
    rows = [
        (1, f"{starts[0]} {inner} {ends[0]}"),
        (2, "\n".join([starts[1], *spread, ends[1]])),
        (3, f"{starts[2]} {inner.upper()} {ends[2]}"),
        (4, "\n".join([starts[3], *spread, ends[3]])),
        (5, f"{starts[4]} {' '.join(spread)}\n{ends[4]} {short}"),
        (6, f"{short} {starts[5]}\n{inner}\n{inner}"),
    ]
    found = {r.doc_id: r for r in deduplicated_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].text for i in (1, 2)] == [rows[0][1], rows[1][1]]
    assert found[3].text == f"{starts[2]} {ends[2]}" and found[3].kept_in == [1] and found[3].passages_cut == 1
    assert found[4].text == f"{starts[3]}\n{ends[3]}" and found[4].kept_in == [2]
    assert found[5].text == f"{starts[4]}\n{ends[4]} {short}"
    assert found[6].text == f"{short} {starts[5]}"


def test_runs_are_those_of_all_windows(spark):
    rng = random.Random(9)
    pool = [[f"w{rng.randrange(300)}" for _ in range(rng.randint(5, 40))] for _ in range(30)]
    texts = [[w for _ in range(rng.randint(0, 12)) for w in rng.choice(pool)] for _ in range(60)] + [["same"] * 70, ["same"] * 30]
    first, expected = {}, set()
    for doc, words in enumerate(texts):
        for at in range(len(words) - 19):
            kept, place = first.setdefault(tuple(words[at : at + 20]), (doc, at))
            if kept != doc or at - place >= 20:
                expected |= {(doc, i) for i in range(at, at + 20)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    runs = repeated_runs(docs, 20).collect()
    covered = [(r.doc_id, i) for r in runs for i in range(r.start, r.end)]
    assert len(covered) == len(set(covered)) and set(covered) == expected


def test_texts_of_a_repeated_id_are_cut_each_for_itself(spark):
    rng = random.Random(10)

    def words(n):
        return " ".join(f"w{rng.randrange(10_000)}" for _ in range(n))

    line, inner = words(60), words(55)
    long = f"{words(70)}\n{words(5)}\n{line}\n{words(80)} {inner} {words(9)}"
    rows = [(1, f"{line}\n{words(90)} {inner}"), (5, "short text"), (5, long), (5, words(60)), (5, None), (None, line)]
    found = deduplicated_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    cut = [r.text for r in found if r.passages_cut]
    assert cut == [long.replace(line + "\n", "").replace(inner + " ", "")]
    assert sorted(r.text for r in found if not r.passages_cut) == sorted(t or "" for i, t in rows if i and t != long)


def test_words_of_a_text_are_hashed_together_and_shared_by_its_paragraphs():
    text = "one two\n\nOne \u00c9t\u00e9\u00a0two  one\n\x00 \x00\x00 a aa\n"
    hashes = word_hashes(text).tolist()
    words = text.lower().split()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    found = [(line, p, h.tolist()) for line, p, h in long_paragraphs(text, 4)]
    assert found == [(2, text.split("\n")[2], hashes[2:6]), (3, text.split("\n")[3], hashes[6:])]
    assert word_hashes(" ").size == 0
