"""Runs of words that repeat, wherever they stand: inside a line or across several.

A passage of ``least`` words is a window on a document's words.  Every window
names an anchor, the smallest hash among its shorter runs, so equal windows name
equal anchors.  Only windows whose anchor occurs twice are then compared by
their own hashes, and repeated windows that touch make up the full run.
Nothing is compared pair by pair.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pluvio.llm.common import join_ids, keep, map_texts, text_key

#: Column that tells the texts of a repeated id apart.
TEXT = "__text"

ANCHORS = pa.schema([("doc_id", pa.int64()), ("anchor", pa.int64()), ("times", pa.int64())])
WINDOWS = pa.schema([(c, pa.int64()) for c in ("doc_id", TEXT, "at", "x", "y")])

#: Odd factors of the two hashes that together stand for a window's words.
FACTORS = (0x9E3779B97F4A7C13, 0xD6E8FEB86659FD93)

#: Odd factor of the hash that stands for a word's letters.
LETTERS = 0xBF58476D1CE4E5B9

#: Powers of a factor that each process remembers.
REMEMBERED_POWERS = 1 << 16


@lru_cache
def _first_powers(factor: int) -> np.ndarray:
    return _raised(factor, REMEMBERED_POWERS)


def _raised(factor: int, count: int) -> np.ndarray:
    raised = np.full(count, factor, np.uint64)
    raised[:1] = 1
    return np.cumprod(raised, dtype=np.uint64)


def powers(factor: int, count: int) -> np.ndarray:
    """The first ``count`` powers of a factor, from 1; they wrap around at 64 bits."""
    return _first_powers(factor)[:count] if count <= REMEMBERED_POWERS else _raised(factor, count)


@lru_cache
def inverse(factor: int) -> int:
    """What undoes a multiplication by an odd factor in 64 bits."""
    return pow(factor, -1, 1 << 64)


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word; words are lower-cased and split at white space.

    All words are hashed at once, from sums over the bytes before their ends.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(f"{' '.join(words)} ".encode(), np.uint8)
    ends = np.flatnonzero(data == ord(" "))
    sums = np.cumsum((data + np.uint8(1)) * powers(LETTERS, len(data)), dtype=np.uint64)[ends]
    hashes = sums.copy()
    hashes[1:] -= sums[:-1]
    hashes[1:] *= powers(inverse(LETTERS), len(data))[ends[:-1] + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(FACTORS[1])
    return hashes ^ (hashes >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int, factor: int) -> np.ndarray:
    """The hash of every run of ``length`` words, from sums over the words before it."""
    sums = np.append(np.uint64(0), np.cumsum(words * powers(factor, len(words)), dtype=np.uint64))
    mixed = (sums[length:] - sums[:-length]) * powers(inverse(factor), len(words))[: len(words) - length + 1]
    return mixed ^ (mixed >> np.uint64(32))


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def anchors_of(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window, and the anchors at each place that some window names."""
    short = (least + 1) // 2
    width = least - short + 1
    runs = run_hashes(words, short, FACTORS[0])
    named = sliding(np.minimum, runs, width)
    around = np.pad(named, width - 1)
    return named.view(np.int64), runs[runs == sliding(np.maximum, around, width)].view(np.int64)


def repeated_runs(texts: DataFrame, least: int = 50) -> DataFrame:
    """Every run of ``least`` or more words that an earlier place holds: doc_id, ``TEXT``, start, end, kept_in.

    ``texts`` has doc_id and text; an id may have several texts, told apart by ``text_key``.  Words are counted from 0 and ``end`` is the
    first word after the run.  Of equal windows the one in the smallest document
    id (there the first) stays; a window that overlaps the one that stays is no
    repeat of it.  ``kept_in`` lists the documents that hold the run's windows.
    """

    def anchored(ids: list[int], batch: list[str]) -> dict:
        out = [np.zeros((3, 0), np.int64)]
        for doc, words in zip(ids, map(word_hashes, batch)):
            if len(words) >= least:
                anchors, times = np.unique(anchors_of(words, least)[1], return_counts=True)
                out.append(np.stack([np.full(len(anchors), doc), anchors, times]))
        return dict(zip(ANCHORS.names, np.hstack(out)))

    anchors = keep(map_texts(texts, anchored, ANCHORS), "anchors")
    shared = anchors.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    wanted = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    def windowed(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part, out = batch.slice(first, 64), [np.zeros((5, 0), np.int64)]
                for doc, key, text, some in zip(*(part[c].to_pylist() for c in ("doc_id", TEXT, "text", "anchors"))):
                    if len(words := word_hashes(text)) >= least:
                        at = np.flatnonzero(np.isin(anchors_of(words, least)[0], some))
                        keys = (run_hashes(words, least, f)[at].view(np.int64) for f in FACTORS)
                        out.append(np.stack([np.full(len(at), doc), np.full(len(at), key), at, *keys]))
                columns = [pa.array(c, f.type) for c, f in zip(np.hstack(out), WINDOWS)]
                yield pa.RecordBatch.from_arrays(columns, schema=WINDOWS)

    sources = join_ids(texts, keep(wanted, "anchored-documents"), "inner")
    sources = sources.select("doc_id", text_key().alias(TEXT), "text", "anchors")
    windows = keep(sources.mapInArrow(windowed, from_arrow_schema(WINDOWS)), "windows")
    firsts = windows.groupBy("x", "y").agg(F.min(F.struct("doc_id", TEXT, "at")).alias("first"), F.count("*").alias("n"))
    repeats = (
        windows.join(firsts.where("n > 1"), ["x", "y"])
        .where(
            (F.col("doc_id") != F.col("first.doc_id")) | (F.col(TEXT) != F.col(f"first.{TEXT}"))
            | (F.col("at") - F.col("first.at") >= least)
        )
        .select("doc_id", TEXT, "at", F.col("first.doc_id").alias("kept_in"))
    )
    order = Window.partitionBy("doc_id", TEXT).orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(order) > least, F.lit(True)).cast("int")
    return (
        repeats.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
        .groupBy("doc_id", TEXT, "run")
        .agg(F.min("at").alias("start"), (F.max("at") + least).alias("end"), F.collect_set("kept_in").alias("kept_in"))
        .drop("run")
    )


def without_runs(text: str, runs: list[tuple[int, int]]) -> str:
    """The text without the words of each ``(start, end)``.

    Of the white space before and after a run one stays, the one with more line breaks.
    """
    places = [m.span() for m in re.finditer(r"\S+", text)]
    left, at = [], 0
    for start, end in sorted(runs):
        before = text[places[start - 1][1] if start else 0 : places[start][0]]
        after = text[places[end - 1][1] : places[end][0] if end < len(places) else len(text)]
        left.append(text[at : places[start][0] - len(before)])
        both = start > 0 and end < len(places)
        left.append(max(before, after, key=lambda gap: gap.count("\n")) if both else "")
        at = places[end - 1][1] + len(after)
    return "".join(left) + text[at:]


def cut_runs(text: Column, runs: Column) -> Column:
    """``text`` without ``runs``, an array of (start, end); unchanged where that is null."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(texts, starts, ends)
        return pd.Series([None if t is None else without_runs(t, list(zip(s, e))) for t, s, e in rows], dtype=object)

    return F.coalesce(cut(F.when(runs.isNotNull(), text), runs["start"], runs["end"]), text)
