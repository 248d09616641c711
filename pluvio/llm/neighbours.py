"""Approximate nearest neighbours by largest inner product: multiprobe p-stable hashing."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pluvio.llm.common import keep
from pluvio.session import share_package_with_workers

FOUND = pa.schema([("query", pa.int64()), ("node", pa.int64()), ("score", pa.float64())])

#: Vectors in a block that is compared at once with a block of queries.
BLOCK = 1024

#: Candidates that a task holds while it compares blocks (24 bytes each).
HELD = 1_000_000


class Hashing:
    """Tables of p-stable hashes: projections on Gaussian directions, cut into cells of one width.

    ``largest`` is the largest norm; a further coordinate makes all vectors that
    long, so the nearest vector is the one with the largest inner product.
    """

    def __init__(self, size: int, largest: float, tables: int, functions: int, width: float, cosine: float):
        draw = np.random.default_rng(5)
        self.directions = draw.normal(size=(tables, size + 1, functions))
        self.shifts = draw.uniform(0, width, size=(tables, functions))
        self.largest, self.width, self.cosine = largest, width, cosine
        self.low = -math.ceil(3 / width) - 1
        self.cells = 1 - 2 * self.low

    def _projected(self, vectors: np.ndarray, table: int, query: bool) -> np.ndarray:
        scale = np.linalg.norm(vectors, axis=1, keepdims=True) if query else self.largest
        unit = vectors / scale
        rest = np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1, keepdims=True)))
        return np.hstack([unit, 0 * rest if query else rest]) @ self.directions[table]

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each vector; the outermost cells take all that lies beyond."""
        cell = np.floor((self._projected(vectors, table, False) + self.shifts[table]) / self.width)
        cell = np.clip(cell, self.low, -self.low).astype(np.int64) - self.low
        return cell @ self.cells ** np.arange(cell.shape[1])[::-1]

    def probes(self, queries: np.ndarray, table: int, success: float) -> tuple[np.ndarray, np.ndarray]:
        """``(query row, bucket)`` of the likeliest buckets until they hold a neighbour with chance ``success``.

        A neighbour at ``cosine`` projects near the query's projection times
        that cosine, with normal spread; a bucket's chance is the product over cells.
        """
        at = self._projected(queries, table, True)
        edges = np.arange(self.low, 2 - self.low) * self.width
        place = (edges - self.shifts[table][:, None] - self.cosine * at[:, :, None]) / math.sqrt(1 - self.cosine**2)
        below = 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(place / math.sqrt(2)))
        below[:, :, 0], below[:, :, -1] = 0, 1
        cells = np.diff(below, axis=2)
        chance = cells[:, 0]
        for i in range(1, cells.shape[1]):
            chance = (chance[:, :, None] * cells[:, i][:, None, :]).reshape(len(queries), -1)
        order = np.argsort(-chance, axis=1)
        reached = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
        wanted = np.hstack([np.ones((len(queries), 1), bool), reached[:, :-1] < success])
        row, rank = np.nonzero(wanted)
        return row, order[row, rank]


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = 20,
    tables: int = 2,
    functions: int | None = None,
    width: float = 1.5,
    success: float = 0.75,
    cosine: float = 0.4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The rows of ``vectors`` with the largest inner product for every row of ``queries``.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id;
    a row is no neighbour of its own id.  Vectors that are null, zero, of
    another length than most, or hold a null or non-finite component take no part, nor do rows without an id.

    Every vector is indexed.  Equal vectors are searched once: of each, only
    the smallest ids can be among the results.  A query visits each table's
    buckets, likeliest first, until one more neighbour at ``cosine`` is found
    with chance ``success``; candidates of all tables are ranked by their exact
    product.  Queries that find too few visit every bucket.  More ``functions``
    make more and smaller buckets; by default their number grows with the table, from 3 to 5.
    """
    share_package_with_workers(vectors.sparkSession)
    rows, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    sizes = rows.groupBy("size").agg(F.count("*").alias("n"), F.max("norm").alias("largest"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        most = {"size": 1, "largest": 1.0, "n": 0}
    rows, asked = rows.where(F.col("size") == most["size"]), asked.where(F.col("size") == most["size"])
    functions = functions or 3 + sum(most["n"] > BLOCK * 7**more for more in (3, 4))
    hashing = Hashing(most["size"], most["largest"], tables, functions, width, cosine)
    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism

    first = Window.partitionBy("vector").orderBy("vec_id")
    nodes = keep(
        rows.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= neighbours + 1)
        .groupBy("vector").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")),
        "vectors",
    )
    wanted = keep(asked.join(nodes.select("vector", "node"), "vector", "left").select(
        F.col("vec_id").alias("query_id"), "vector", F.coalesce("node", -1 - F.col("vec_id")).alias("query")
    ), "queries")
    distinct = wanted.select("query", "vector").dropDuplicates(["query"])
    index = _blocks(_placed(nodes.select("node", "vector"), lambda v, t: (np.arange(len(v)), hashing.buckets(v, t)), tables))

    def search(some: DataFrame, chance: float, among: int) -> DataFrame:
        visits = _placed(
            some.select(F.col("query").alias("node"), "vector"), lambda v, t: hashing.probes(v, t, chance), among
        )
        # Buckets are dealt to as many tasks as run at once: a task hands on one list per query, not one per bucket.
        asking = _blocks(visits).withColumnsRenamed({"nodes": "queries", "vectors": "asked"}).drop("slice")
        pairs = asking.repartition(tasks, "bucket").join(index.repartition(tasks, "bucket"), "bucket")
        found = pairs.select("queries", "asked", "nodes", "vectors").mapInArrow(
            lambda batches: _best(batches, neighbours + 1), from_arrow_schema(FOUND)
        )
        return _top(found.dropDuplicates(["query", "node"]), "query", "node", neighbours + 1)

    found = keep(search(distinct, success, tables), "found")
    total = nodes.count()
    enough = found.groupBy("query").count().where(F.col("count") >= min(neighbours + 1, total))
    short = keep(distinct.join(enough, "query", "left_anti"), "short-queries")
    if not short.isEmpty():
        found = found.join(short, "query", "left_anti").unionByName(search(short, 2.0, 1))
    expanded = found.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    best = keep(_top(expanded, "query", "vec_id", neighbours + 1), "nearest")
    answers = wanted.select("query_id", "query").join(best, "query").where("query_id != vec_id")
    return _top(answers, "query_id", "vec_id", neighbours, "rank").select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows that take part, with the vector's length and norm."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    rows = rows.where("vec_id IS NOT NULL").withColumn("norm", F.sqrt(square)).withColumn("size", F.size("vector"))
    return rows.where((F.col("norm") > 0) & (F.col("norm") < float("inf")))


def _top(rows: DataFrame, key: str, tie: str, n: int, rank: str = "place") -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), tie)
    ranked = rows.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= n)
    return ranked if rank == "rank" else ranked.drop(rank)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _placed(rows: DataFrame, place, tables: int) -> DataFrame:
    """``(bucket, node, vector)`` rows: where ``place(matrix, table)`` puts each vector in each table."""
    schema = pa.schema([("bucket", pa.int64()), ("node", pa.int64()), ("vector", pa.list_(pa.float64()))])

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                matrix = _matrix(part["vector"])
                for table in range(tables):
                    row, bucket = place(matrix, table)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket * tables_stride + table), part["node"].take(pa.array(row)),
                         part["vector"].cast(pa.list_(pa.float64())).take(pa.array(row))], schema=schema
                    )

    tables_stride = 1 << 10
    return rows.select("node", "vector").mapInArrow(run, from_arrow_schema(schema))


def _blocks(placed: DataFrame) -> DataFrame:
    """Gather each bucket's vectors into blocks of about ``BLOCK``; a crowded bucket has many."""
    placed = keep(placed, "placed")
    sizes = placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("slices"))
    sliced = placed.join(sizes, "bucket").withColumn("slice", F.expr("pmod(xxhash64(node), slices)"))
    return sliced.groupBy("bucket", "slice").agg(
        F.collect_list(F.struct("node", "vector")).alias("rows")
    ).select("bucket", "slice", F.col("rows.node").alias("nodes"), F.col("rows.vector").alias("vectors"))


def _best(batches, n: int):
    """Each query's best vectors among all pairs of blocks of a task.

    Candidates are cut down to the best whenever ``HELD`` have come together.  Where so
    many queries meet in a task that this frees little, their lists are handed on early.
    """
    held, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            queries, asked, nodes, vectors = (batch[c][i].values for c in ("queries", "asked", "nodes", "vectors"))
            scores = _matrix(asked) @ _matrix(vectors).T
            take = min(n, scores.shape[1])
            cut = np.partition(scores, -take, axis=1)[:, -take]
            row, column = np.nonzero(scores >= cut[:, None])
            held.append((queries.to_numpy()[row], nodes.to_numpy()[column], scores[row, column]))
            size += len(row)
            if size > HELD:
                held = [_first(held, n)]
                size = len(held[0][0])
                if size > HELD // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], schema=FOUND)
                    held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _first(held, n)], schema=FOUND)


def _first(parts: list[tuple], n: int) -> tuple[np.ndarray, ...]:
    """The ``n`` best different nodes of every query, ties to the smaller node."""
    query, node, score = (np.concatenate(column) for column in zip(*parts))
    # A node met in several tables may differ in the last bits of its score.
    order = np.lexsort((node, query))
    new = np.diff(query[order], prepend=query[order[0]] - 1) != 0
    order = order[new | (np.diff(node[order], prepend=node[order[0]] - 1) != 0)]
    order = order[np.lexsort((node[order], -score[order], query[order]))]
    starts = np.flatnonzero(np.diff(query[order], prepend=query[order[0]] - 1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    order = order[place < n]
    return query[order], node[order], score[order]
