"""Near duplicates by SimHash: fingerprints in few differing bits, found through shared blocks."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.common import join_ids, keep, map_texts, texts_of
from pluvio.llm.components import components

FINGERPRINTS = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

#: Buckets of up to this many fingerprints are compared pair by pair.
PAIRED_BUCKET = 32


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, signed; 0 without words.

    A-Z are lower-cased and words are split at ASCII white space.  A bit is set
    if it is set in over half the XXH64 hashes (seed 42) of the shingles.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    last = ends[shingle - 1 :] or [ends[-1]]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, last)), np.uint64, len(last)
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links.  Null and
    empty texts have fingerprint zero and are linked like any other.  Rows
    without an id take no part; an empty table gives an empty result.
    """

    def hashed(ids: list[int], batch: list[str]) -> dict:
        return {"doc_id": ids, "fingerprint": [fingerprint(t, shingle) for t in batch]}

    marked = keep(map_texts(texts_of(docs, id_col, text_col), hashed, FINGERPRINTS), "fingerprints")
    nodes = keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    merged = components(close_fingerprints(nodes, distance))
    classes = nodes.join(merged, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def close_fingerprints(nodes: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all ``nodes(node, fingerprint)`` within ``distance`` bits.

    The 64 bits are split into ``distance + 3`` blocks.  Two fingerprints in
    reach differ in at most ``distance`` blocks, so they share at least three
    and meet in the bucket of those.  Small buckets are compared pair by pair.
    In a bucket that many fingerprints share, each is listed under every value
    half the distance away instead: two in reach have such a value in common,
    so linking its members to the smallest joins the same documents without
    forming pairs.
    """
    blocks = distance + 3
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [
        _signed(sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen))
        for chosen in combinations(range(blocks), 3)
    ]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    placed = nodes.select("node", "fingerprint", F.explode(keys).alias("bucket"))
    busy = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    met = keep(placed.join(busy, "bucket"), "buckets")
    paired = met.where(F.col("members") <= PAIRED_BUCKET)
    left, right = paired.alias("l"), paired.alias("r")
    pairs = (
        left.join(right, F.col("l.bucket") == F.col("r.bucket"))
        .where("l.node < r.node")
        .where(F.expr("bit_count(l.fingerprint ^ r.fingerprint)") <= distance)
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    )
    crowded = met.where(F.col("members") > PAIRED_BUCKET).select("node", "fingerprint").distinct()
    return pairs.union(_through_midpoints(crowded, distance)).distinct()


def _through_midpoints(nodes: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints that meet at a value about half the distance away."""
    half = distance // 2
    flips = [
        (len(bits), _signed(sum(1 << b for b in bits)))
        for n in range(distance - half + 1)
        for bits in combinations(range(64), n)
    ]
    offsets = F.array(*[F.struct(F.lit(n).alias("bits"), F.lit(f).alias("flip")) for n, f in flips])
    near = nodes.select("node", "fingerprint", F.inline(offsets)).select(
        "node", "bits", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")
    )
    hubs = near.groupBy("middle").agg(
        F.min(F.when(F.col("bits") <= half, F.col("node"))).alias("hub"), F.count("*").alias("members")
    )
    met = near.join(hubs.where("members > 1 AND hub IS NOT NULL"), "middle").where("node != hub")
    return met.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """The documents, one of each group of near duplicates (the smallest id); all columns stay."""
    found = near_duplicates(docs, id_col, text_col, shingle, distance)
    dropped = found.where("doc_id != component_id").select("doc_id").distinct()
    return join_ids(docs, keep(dropped, "dropped"), "left_anti", id_col)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
