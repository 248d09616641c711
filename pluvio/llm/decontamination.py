"""Benchmark passages in documents: one automaton over the words of all test items, run over each text once."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pluvio.llm.common import TEXTS_PER_CALL, keep, texts_of
from pluvio.session import share_package_with_workers

#: A word holds ASCII letters, digits and any character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The same rule for UTF-8 bytes: capitals become small, all that is no word a space.
WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).translate(bytes.maketrans(CAPITALS.encode(), SMALL.encode()))
)

#: Items are handed on in pieces of this many words; an automaton takes this many pieces (about 1 KB a word).
PIECE_WORDS, PIECES = 500, 400

PASSAGE = pa.struct([(n, pa.int64()) for n in ("first_word", "end_word", "start", "end")])
FOUND = pa.schema([
    ("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()),
    ("passages", pa.list_(PASSAGE)), ("items", pa.list_(pa.string())),
])


def words_of(text: str) -> list[bytes]:
    """The words of a text in order, with small ASCII letters."""
    return text.encode().translate(WORD_BYTES).split()


class ItemWindows:
    """An automaton that finds every window of ``length`` words of the given items.

    ``pieces`` are ``(item, words)``; one with fewer words is a single window.
    """

    def __init__(self, pieces: list[tuple[str, list[str]]], length: int):
        import ahocorasick

        self.numbers: dict[bytes, int] = {}
        owners = defaultdict(set)
        for item, words in pieces:
            row = tuple(self.numbers.setdefault(w.encode(), len(self.numbers) + 1) for w in words)
            for at in range(max(1, len(row) - length + 1)):
                owners[row[at : at + length]].add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, items in owners.items():
            self.automaton.add_word(window, (len(window), items))
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches ``(first, end)`` of words that windows cover, and the items they come from."""
        stretches, found = [], set()
        for last, (size, items) in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
            found |= items
            stretches = joined(stretches, last + 1 - size, last + 1)
        return stretches, found


def joined(stretches: list[tuple[int, int]], first: int, end: int) -> list[tuple[int, int]]:
    """Add a stretch that ends last, merging those that it touches."""
    while stretches and stretches[-1][1] >= first:
        first = min(first, stretches.pop()[0])
    stretches.append((first, end))
    return stretches


def placed(text: str, stretches: list[tuple[int, int]]) -> list[dict]:
    """Stretches of words with their character offsets in the original text."""
    if not stretches:
        return []
    spans = [m.span() for m in re.finditer(WORD, text)]
    return [{"first_word": a, "end_word": b, "start": spans[a][0], "end": spans[b - 1][1]} for a, b in stretches]


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    pieces_at_once: int = PIECES,
) -> DataFrame:
    """Where documents hold ``length`` consecutive words of a test item, whatever stands between the words.

    Returns doc_id, n_words, ``passages`` (word numbers from 0 and character
    offsets in the original text, ends exclusive, touching ones merged) and
    ``items`` (the items found, sorted, as strings).  An item of fewer words counts
    if all of them follow each other.  Null and empty texts have no words, items
    without an id or words take no part, nor do documents without an id; a repeated document has
    as many rows.

    Texts are scanned where they lie, without a shuffle.  A benchmark of more than
    ``pieces_at_once`` pieces is searched for in several scans, so no task holds more.
    """
    share_package_with_workers(docs.sparkSession)
    small = F.translate(F.col(item_text_col), CAPITALS, SMALL)
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.regexp_extract_all(small, F.lit(WORD), F.lit(0)).alias("words")
    ).where("item IS NOT NULL AND size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)), F.lit(PIECE_WORDS))
    pieces = keep(
        items.select("item", "words", F.explode(starts).alias("at"))
        .select("item", F.slice("words", F.col("at") + 1, PIECE_WORDS + length - 1).alias("words")).distinct(),
        "benchmark",
    )
    scans = max(1, math.ceil(pieces.count() / pieces_at_once))
    found = texts_of(docs, id_col, text_col).select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first_word:long,end_word:long,start:long,end:long>>").alias("passages"),
        F.array().cast("array<string>").alias("items"),
    )
    for scan in range(scans):
        part = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(scans)) == scan)
        found = _scanned(found, [(r.item, r.words) for r in part.collect()], length, last=scan == scans - 1)
        if scan < scans - 1:
            found = keep(found, "scanned")
    return found.drop("text")


def _scanned(found: DataFrame, pieces: list[tuple[str, list[str]]], length: int, last: bool) -> DataFrame:
    """Add what ``pieces`` hit to the rows of ``found``; the last scan leaves out the texts."""

    def run(batches):
        windows = ItemWindows(pieces, length) if pieces else None
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_CALL):
                rows = batch.slice(at, TEXTS_PER_CALL).to_pylist()
                for row in rows:
                    words = words_of(row["text"])
                    row["n_words"] = len(words)
                    stretches, items = windows.find(words) if windows else ([], set())
                    if items:
                        known = [(p["first_word"], p["end_word"]) for p in row["passages"]]
                        merged = []
                        for first, end in sorted(known + stretches, key=lambda s: s[::-1]):
                            merged = joined(merged, first, end)
                        row["passages"] = placed(row["text"], merged)
                        row["items"] = sorted(items.union(row["items"]))
                    if last:
                        row["text"] = None
                yield pa.RecordBatch.from_pylist(rows, schema=FOUND)

    return found.mapInArrow(run, from_arrow_schema(FOUND))


def covered_words(passages: Column) -> Column:
    """How many words the passages of a document cover."""
    return F.aggregate(passages, F.lit(0).cast("long"), lambda n, p: n + p["end_word"] - p["first_word"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no passage of a test item; all columns stay.

    Documents without an id stay.  ``options`` are those of ``benchmark_passages``.
    """
    hit = benchmark_passages(docs, benchmark, id_col=id_col, **options).where(F.size("items") > 0)
    return docs.join(hit.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti")
