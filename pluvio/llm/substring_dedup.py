"""Repeated passages: similar paragraphs, then equal runs of words anywhere, cut out of all but one place.

Paragraphs are found by MinHash banding, verified and clustered.  Passages that are set
into other text or run over several lines are found by their words (``word_runs``).
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pluvio.llm.common import join_ids, keep, map_texts, text_key, texts_of
from pluvio.llm.components import components
from pluvio.llm.word_runs import TEXT, cut_runs, repeated_runs, word_hashes

PARAGRAPHS = pa.schema([
    ("doc_id", pa.int64()), (TEXT, pa.int64()), ("line", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64())),
])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
SHINGLES = pa.schema([("digest", pa.binary()), ("shingles", pa.list_(pa.int64()))])


#: Paragraphs of a bucket that all others are compared with first.
LEADERS = 3

#: Paragraphs of a bucket that are compared at once with as many others.
BLOCK = 256


@lru_cache
def tune_bands(similarity: float, recall: float = 0.99, background: float = 0.4, chance: float = 0.05) -> tuple[int, int]:
    """Bands and rows per band: the fewest bands that find ``recall`` of the pairs at
    ``similarity`` while pairs at ``background`` meet with at most ``chance``."""
    fitting = (
        (bands, rows)
        for bands in range(1, 257)
        for rows in range(1, 33)
        if 1 - (1 - similarity**rows) ** bands >= recall and 1 - (1 - background**rows) ** bands <= chance
    )
    return next(fitting)


@lru_cache
def band_factors(count: int) -> np.ndarray:
    """Random odd factors, one for each hash function."""
    return np.random.default_rng(11).integers(1, 1 << 63, size=count, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Distinct hashes of a paragraph's word shingles; words are lower-cased and split at white space."""
    return hashed_shingles(word_hashes(text), width)


def hashed_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of the shingles of a paragraph, given its words' hashes."""
    count = max(1, len(words) - width + 1)
    mixed = np.zeros(count, np.uint64)
    for i, factor in enumerate(band_factors(width)[: len(words)]):
        mixed += words[i : i + count] * factor
    mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    first = np.ones(count, bool)
    np.not_equal(mixed[1:], mixed[:-1], out=first[1:])
    return mixed[first]


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band, equal for two paragraphs if the band's minima are."""
    factors = band_factors(bands * rows)
    minima = (shingles[None, :] * factors[:, None]).min(axis=1)
    mixed = (minima ^ (minima >> np.uint64(29))) * factors[::-1]
    mixed ^= mixed >> np.uint64(32)
    return (mixed.reshape(bands, rows).sum(axis=1) * factors[:bands]).view(np.int64)


def paragraph_key(text: str) -> bytes:
    return hashlib.md5(" ".join(text.lower().split()).encode(), usedforsecurity=False).digest()


def long_paragraphs(text: str, least: int):
    """``(line, paragraph, hashes of its words)`` of the lines that have at least ``least`` words."""
    lines = text.split("\n")
    if max(map(len, lines)) < 2 * least - 1:
        return
    words, at = word_hashes(text), 0
    for i, line in enumerate(lines):
        count = len(line.split())
        if count >= least:
            yield i, line, words[at : at + count]
        at += count


def repeated_passages(
    docs: DataFrame,
    least_words: int = 50,
    width: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every paragraph that repeats an earlier one: doc_id, ``TEXT`` (see ``text_key``), line (from 0), kept_in.

    Paragraphs are lines of at least ``least_words`` words.  Two are linked
    when their shingles of ``width`` words have a Jaccard similarity of
    ``similarity`` or more; of all that are linked, directly or through others,
    the one in the smallest document id (there the first) stays.
    """
    texts, (bands, rows) = texts_of(docs, id_col, text_col), tune_bands(similarity)

    def signed(ids: list[int], batch: list[str]) -> dict:
        out = [
            (doc, xxhash.xxh64_intdigest(text, 42), line, paragraph_key(p), band_keys(hashed_shingles(words, width), bands, rows))
            for doc, text in zip(ids, batch)
            for line, p, words in long_paragraphs(text, least_words)
        ]
        columns = dict(zip(PARAGRAPHS.names, zip(*out) if out else [()] * 5))
        return {**columns, TEXT: np.array(columns[TEXT], np.uint64).view(np.int64)}

    found = keep(map_texts(texts, signed, PARAGRAPHS), "paragraphs")
    nodes = keep(
        found.groupBy("digest", "bands").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "paragraph-nodes",
    )
    merged = _clusters(texts, nodes, least_words, width, similarity)
    clusters = nodes.join(merged, "node", "left").select(
        "digest", "copies", F.col("component").isNotNull().alias("linked"), F.coalesce("component", "node").alias("cluster")
    )
    members = found.drop("bands").join(clusters.where("linked OR copies > 1"), "digest")
    members = keep(members.select("doc_id", TEXT, "line", "cluster"), "repeats")
    place = F.struct("doc_id", TEXT, "line")
    firsts = members.groupBy("cluster").agg(F.min(place).alias("first"))
    return members.join(firsts, "cluster").where(place != F.col("first")).select(
        "doc_id", TEXT, "line", F.col("first.doc_id").alias("kept_in")
    ).distinct()


def _clusters(texts: DataFrame, nodes: DataFrame, least_words: int, width: int, similarity: float) -> DataFrame:
    """Components of similar paragraphs among those that share a band.

    All paragraphs of a bucket are first compared with ``LEADERS`` of them, and
    the similar ones merged; then those of buckets that still hold several
    components are compared block by block within the tasks, which report only
    links that join components.
    """
    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = keep(placed.join(shared.select("bucket"), "bucket"), "band-buckets")
    candidates = keep(
        met.select("node").distinct().join(nodes.select("node", "digest", "doc_id"), "node"), "candidates"
    )
    wanted = candidates.groupBy("doc_id").agg(F.collect_list("digest").alias("digests"))

    def shingled(rows):
        for batch in rows:
            for at in range(0, batch.num_rows, 1024):
                part, out = batch.slice(at, 1024), {}
                for text, digests in zip(part["text"].to_pylist(), part["digests"].to_pylist()):
                    for _, p, words in long_paragraphs(text, least_words):
                        if (key := paragraph_key(p)) in digests:
                            out[key] = hashed_shingles(words, width).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out.keys(), pa.binary()), pa.array(out.values(), pa.list_(pa.int64()))], schema=SHINGLES
                )

    sources = join_ids(texts, keep(wanted, "candidate-documents"), "inner")
    shingles = sources.select("text", "digests").mapInArrow(shingled, from_arrow_schema(SHINGLES))
    shingles = keep(shingles.dropDuplicates(["digest"]).join(candidates, "digest").select("node", "shingles"), "shingles")

    def similar(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(shingles.withColumnsRenamed({"node": "a", "shingles": "x"}), "a").join(
            shingles.withColumnsRenamed({"node": "b", "shingles": "y"}), "b"
        )
        shared = F.size(F.array_intersect("x", "y"))
        return sides.where(shared >= similarity * (F.size("x") + F.size("y") - shared)).select("a", "b")

    orders = [F.min_by("node", F.xxhash64("node", F.lit(turn))) for turn in range(LEADERS)]
    leaders = met.groupBy("bucket").agg(F.array_distinct(F.array(*orders)).alias("leaders"))
    led = met.join(leaders, "bucket").select("node", F.explode("leaders").alias("leader")).where("node != leader")
    links = keep(similar(led.select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct()), "links")
    merged = components(links)
    labelled = met.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = labelled.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")
    )
    groups = keep(labelled.join(several.where("low < high AND members > 2").select("bucket"), "bucket"), "open-buckets")
    if groups.isEmpty():
        return merged
    blocks = F.ceil(F.count("*").over(Window.partitionBy("bucket")) / BLOCK)
    blocks = keep(
        groups.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).join(shingles, "node").groupBy("bucket", "block")
        .agg(F.collect_list(F.struct("node", "component", "shingles")).alias("rows")), "blocks",
    )
    left, right = (blocks.select("bucket", F.col("block").alias(f"{s}_block"), F.col("rows").alias(s)) for s in "xy")
    both = left.join(right, "bucket").where("x_block <= y_block").select("x", "y")
    rest = both.mapInArrow(lambda batches: _joining(batches, similarity), from_arrow_schema(LINKS))
    return components(links.union(rest))


def _joining(batches, similarity: float):
    """Links between similar paragraphs of two blocks, as many as it takes to join their components."""
    for batch in batches:
        for row in range(batch.num_rows):
            (xs, x_root, x_sets), (ys, y_root, y_sets) = (_block(batch[side][row].values) for side in "xy")
            sizes = np.array([len(s) for s in y_sets])
            codes, owners = np.concatenate(y_sets), np.repeat(np.arange(len(ys)), sizes)
            order = np.argsort(codes)
            codes, owners, found = codes[order], owners[order], []
            for i, shingles in enumerate(x_sets):
                first, end = np.searchsorted(codes, shingles), np.searchsorted(codes, shingles, "right")
                counts = end - first
                at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
                shared = np.bincount(owners[at], minlength=len(ys))
                similar = shared >= similarity * (len(shingles) + sizes - shared)
                while len(new := np.flatnonzero(similar & (y_root != x_root[i]))):
                    found.append((xs[i], ys[new[0]]))
                    old, kept = y_root[new[0]], x_root[i]
                    x_root[x_root == old], y_root[y_root == old] = kept, kept
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=LINKS)


def _block(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    nodes, roots, sets = rows.flatten()
    return nodes.to_numpy(), roots.to_numpy().copy(), [s.values.to_numpy() for s in sets]


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with repeated passages cut out of their texts; all columns stay.

    A passage is a paragraph similar to an earlier one, or a run of words that an
    earlier place holds, inside a line or across several.  Adds no column and
    drops no document; a document whose passages were all cut keeps an empty
    text.  Null texts, short passages and rows without an id pass unchanged.
    ``options`` are those of ``repeated_passages``.
    """
    return _cut(docs, id_col, text_col, **options).drop(*CUT_COLUMNS)


#: Columns that tell what was cut, named so that they do not meet the documents' own.
CUT_COLUMNS = CUT, KEPT, RUNS, RUNS_KEPT = "__cut_lines", "__kept_in", "__cut_runs", "__runs_kept_in"


def _cut(docs: DataFrame, id_col: str, text_col: str, least_words: int = 50, **options) -> DataFrame:
    """Cut similar paragraphs, then the runs that repeat in what is left, so that one copy of each stays."""
    repeated = repeated_passages(docs, least_words, id_col=id_col, text_col=text_col, **options)
    lines = repeated.groupBy("doc_id", TEXT).agg(
        F.collect_set("line").alias(CUT), F.array_sort(F.collect_set("kept_in")).alias(KEPT)
    )
    marked = join_ids(docs.withColumn(TEXT, text_key(text_col)), keep(lines, "cuts"), "left", id_col, also=(TEXT,))
    kept = F.filter(F.split(text_col, "\n", -1), lambda p, i: ~F.array_contains(CUT, i.cast("long")))
    left = marked.withColumn(text_col, F.when(F.col(CUT).isNull(), F.col(text_col)).otherwise(F.concat_ws("\n", kept)))
    runs = repeated_runs(texts_of(left, id_col, text_col), least_words).groupBy("doc_id", TEXT).agg(
        F.collect_list(F.struct("start", "end")).alias(RUNS), F.flatten(F.collect_list("kept_in")).alias(RUNS_KEPT)
    )
    left = left.withColumn(TEXT, text_key(text_col))
    marked = join_ids(left, keep(runs, "run-cuts"), "left", id_col, also=(TEXT,)).drop(TEXT)
    return marked.withColumn(text_col, cut_runs(F.col(text_col), F.col(RUNS)))


def deduplicated_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: doc_id, text without repeated passages, how many were cut, and
    the documents that keep them (null where nothing was cut)."""
    cuts = [F.coalesce(F.size(c), F.lit(0)) for c in (CUT, RUNS)]
    keepers = F.array_sort(F.array_union(*(F.coalesce(c, F.array().cast("array<bigint>")) for c in (KEPT, RUNS_KEPT))))
    return _cut(texts_of(docs, id_col, text_col), "doc_id", "text", **options).select(
        "doc_id", "text", sum(cuts[1:], cuts[0]).alias("passages_cut"),
        F.when(F.size(keepers) > 0, keepers).alias("kept_in"),
    )
