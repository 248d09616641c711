"""Hard negatives for contrastive training, from exact integer scores by table lookup.

Vectors are rounded to whole numbers and stored as bit planes: one bit of every
component, eight components to a byte.  For each anchor and each eight components
a table holds the sums of all 256 subsets of the anchor's components.  A plane's
share of a score is then one lookup per byte, and the planes are added with
shifts.  Every candidate is scored; nothing is estimated.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pluvio.llm.common import keep
from pluvio.session import share_package_with_workers

#: Anchors handed to the tasks at once, those whose tables are used together, and candidates scored together.
ANCHORS, TILE, ROWS = 4096, 128, 1024

#: Scores stay below this size, so that they are exact and can be ordered together with a row's place.
LARGEST = 1 << 52
NO_SCORE = np.int64(-LARGEST)

PACKED = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("planes", pa.binary())])
BEST = pa.schema([
    ("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
    ("vec_id", pa.int64()), ("score", pa.int64()),
])


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Whole numbers ``(row, component)`` as bytes ``(row, plane, group of eight)``, in two's complement."""
    bits = values[:, None, :] >> np.arange(planes)[None, :, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def from_planes(packed: np.ndarray) -> np.ndarray:
    """The numbers that ``bit_planes`` packed, with zeros up to a multiple of eight components."""
    weights = 1 << np.arange(packed.shape[1])
    weights[-1] *= -1
    return np.tensordot(np.unpackbits(packed, axis=2, bitorder="little"), weights, axes=(1, 0))


class SubsetSums:
    """The lookup tables of some anchors, whose components are whole numbers."""

    def __init__(self, anchors: np.ndarray, kind: type):
        subsets = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        groups = anchors.reshape(len(anchors), -1, 8).astype(kind)
        self.tables = np.ascontiguousarray(np.einsum("sj,agj->gsa", subsets.astype(kind), groups))

    def scores(self, packed: np.ndarray) -> np.ndarray:
        """Inner products of all rows with all anchors."""
        total = np.zeros((len(packed), self.tables.shape[2]), self.tables.dtype)
        for plane in range(packed.shape[1] - 1, -1, -1):
            total <<= 1
            add = np.subtract if plane == packed.shape[1] - 1 else np.add
            for group, table in enumerate(self.tables):
                add(total, table[packed[:, plane, group]], out=total)
        return total


class Best:
    """The ``n`` best rows seen so far for each of ``count`` searches, ties to the smaller id."""

    def __init__(self, count: int, n: int):
        self.scores = np.full((count, n), NO_SCORE, np.int64)
        self.ids = np.full((count, n), np.iinfo(np.int64).max)

    def add(self, at: slice, ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> None:
        """Take in ``(row, search)`` scores where they are allowed; ``ids`` ascend."""
        n = self.ids.shape[1]
        order = np.where(allowed, scores, NO_SCORE).T * len(ids) - np.arange(len(ids))
        if n < len(ids):
            rows = np.argpartition(order, -n, axis=1)[:, -n:]
        else:
            rows = np.broadcast_to(np.arange(len(ids)), order.shape)
        found = -(-np.take_along_axis(order, rows, axis=1) // len(ids))
        found = np.where(found > NO_SCORE, found, NO_SCORE)
        scores, ids = np.hstack([self.scores[at], found]), np.hstack([self.ids[at], ids[rows]])
        first = np.lexsort((ids, -scores))[:, :n]
        self.scores[at], self.ids[at] = (np.take_along_axis(x, first, axis=1) for x in (scores, ids))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    anchors_at_once: int = ANCHORS,
) -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` that are not too close.

    A component x counts as floor(scale * x); a score is the integer inner product
    with the anchor, ties go to the smaller id.  Positives are other rows with the
    anchor's label.  A negative has another label and a score of at least ``band[0]``
    and at most ``band[1]`` percent of the positive's.  Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score; fewer rows where
    fewer exist.

    Rows without an id, label or vector, with a null or non-finite component or of
    another length than most take no part.  Rows with the same id are candidates each,
    but one anchor.  Components beyond about 30,000 (for 64 of them) would not give exact
    scores and raise an error.

    All rows are scored against ``anchors_at_once`` anchors at a time, where they lie:
    a task keeps only the best of its rows for each anchor.
    """
    share_package_with_workers(vectors.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"),
    ).where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").where(finite)
    most = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.array_max(F.transform("vector", F.abs))).alias("largest")
    ).orderBy(F.desc("n"), "size").first()
    size, largest = (most["size"], math.floor(scale * most["largest"]) + 1) if most else (1, 1)
    if size * largest**2 >= LARGEST:
        raise ValueError(f"components of up to {most['largest']} are too large for exact scores")
    planes = largest.bit_length() + 1
    kind = np.int32 if size * largest**2 < 1 << 30 else np.int64

    def packed(batches):
        for batch in batches:
            values = batch["vector"].flatten().to_numpy().reshape(-1, size)
            found = bit_planes(np.floor(scale * values).astype(np.int64), planes)
            columns = [batch["vec_id"], batch["label"], pa.array([r.tobytes() for r in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema=PACKED)

    rows = rows.where(F.size("vector") == size)
    candidates = keep(rows.select("vec_id", "label", "vector").mapInArrow(packed, from_arrow_schema(PACKED)), "planes")
    chosen = rows.where("is_anchor").select("vec_id", "label", "vector").mapInArrow(packed, from_arrow_schema(PACKED))
    anchors = keep(chosen.groupBy("vec_id").agg(F.min(F.struct("label", "planes")).alias("a")).select("vec_id", "a.*"), "anchors")

    turns = max(1, math.ceil(anchors.count() / anchors_at_once))
    found = None
    for turn in range(turns):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn).toArrow().sort_by("label")
        search = Search(some, planes, kind)
        near = keep(_first(search.positives(candidates, positives), ["anchor_id"], positives), "positives")
        hard = search.negatives(candidates, near.toArrow(), negatives, band)
        hard = _first(hard, ["anchor_id", "positive_id", "positive_score"], negatives)
        part = keep(hard, "hard-negatives") if turns > 1 else hard
        found = part if found is None else found.union(part)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def _first(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


class Search:
    """Some anchors, to be compared with every row of a table of bit planes."""

    def __init__(self, anchors: pa.Table, planes: int, kind: type):
        self.ids, self.labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
        self.vectors = from_planes(_planes(anchors["planes"].combine_chunks(), planes))
        self.planes, self.kind = planes, kind

    def _scan(self, candidates: DataFrame, searches: list[tuple[np.ndarray, np.ndarray]], n: int, fits) -> DataFrame:
        """From each task, its ``n`` best rows for every anchor in every search.

        A search holds a positive's id and score for each anchor.  ``fits(tile, ids,
        labels)`` chooses the rows to score for a tile of anchors and returns a
        function that tells, from the scores, which pairs a search allows.
        """

        def run(batches):
            found = [Best(len(self.ids), n) for _ in searches]
            tiles = [slice(at, at + TILE) for at in range(0, len(self.ids), TILE)]
            tables = [SubsetSums(self.vectors[tile], self.kind) for tile in tiles]
            for batch in batches:
                batch = batch.sort_by("vec_id")
                for at in range(0, batch.num_rows, ROWS):
                    part = batch.slice(at, ROWS)
                    ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                    packed = _planes(part["planes"], self.planes)
                    for tile, table in zip(tiles, tables):
                        rows, allowed = fits(tile, ids, labels)
                        if rows.any():
                            scores = table.scores(packed[rows])
                            for i, best in enumerate(found):
                                best.add(tile, ids[rows], scores, allowed(i, scores))
            yield _rows(self.ids, searches, found)

        return candidates.mapInArrow(run, from_arrow_schema(BEST))

    def positives(self, candidates: DataFrame, n: int) -> DataFrame:
        """The best other rows of each anchor's label."""

        def fits(tile, ids, labels):
            rows = np.isin(labels, self.labels[tile])
            same = (labels[rows, None] == self.labels[tile]) & (ids[rows, None] != self.ids[tile])
            return rows, lambda i, scores: same

        return self._scan(candidates, [(self.ids, np.zeros_like(self.ids))], n, fits)

    def negatives(self, candidates: DataFrame, positives: pa.Table, n: int, band: tuple[int, int]) -> DataFrame:
        """The best rows of other labels in the band below each positive."""
        place = {a: i for i, a in enumerate(self.ids.tolist())}
        ranks = max(positives["rank"].to_pylist(), default=0)
        ids, scores = np.zeros((2, ranks, len(place)), np.int64)
        known = np.zeros((ranks, len(place)), bool)
        for row in positives.to_pylist():
            at = row["rank"] - 1, place[row["anchor_id"]]
            ids[at], scores[at], known[at] = row["vec_id"], row["score"], True
        low, high = -(-band[0] * scores // 100), band[1] * scores // 100

        def fits(tile, row_ids, labels):
            other = labels[:, None] != self.labels[tile]
            return np.ones(len(labels), bool), lambda i, found: (
                other & known[i, tile] & (found >= low[i, tile]) & (found <= high[i, tile])
            )

        return self._scan(candidates, list(zip(ids, scores)), n, fits)


def _planes(column: pa.Array, planes: int) -> np.ndarray:
    flat = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    return flat.reshape(len(column), planes, -1) if len(column) else np.zeros((0, planes, 1), np.uint8)


def _rows(anchors: np.ndarray, searches: list[tuple[np.ndarray, np.ndarray]], found: list[Best]) -> pa.RecordBatch:
    """The filled places of each search as rows."""
    columns = [np.zeros((5, 0), np.int64)]
    for (positives, scores), best in zip(searches, found):
        row, place = np.nonzero(best.scores > NO_SCORE)
        columns.append(np.stack([anchors[row], positives[row], scores[row], best.ids[row, place], best.scores[row, place]]))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in np.hstack(columns)], schema=BEST)
