"""Helpers shared by the corpus operators: Arrow mapping, written cuts, joins on ids."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pluvio.session import new_run_dir, share_package_with_workers

#: An id list of up to this many rows and bytes on disk (about 100 MB as a hash table) may be broadcast.
BROADCAST_ROWS, BROADCAST_BYTES = 2_000_000, 32_000_000

#: Texts handed to one call of a mapping function, and to Python at once.
TEXTS_PER_CALL, TEXTS_PER_BATCH = 256, 1000

#: Texts can be long, so memory is bounded in bytes where rows reach Python, and few rows are read at once.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(TEXTS_PER_BATCH),
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later plans start from these files, so nothing is computed twice and a
    lost executor costs only its own tasks.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of every document with an id; a null text is an empty one."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).where("doc_id IS NOT NULL")


def text_key(text_col: str = "text") -> Column:
    """Tells the texts of a repeated id apart; a null text is an empty one."""
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def map_texts(
    texts: DataFrame, function: Callable[[list[int], list[str]], dict], schema: pa.Schema, at_once: int = TEXTS_PER_CALL
) -> DataFrame:
    """Apply ``function(ids, texts)`` to slices of ``(doc_id, text)`` rows, in order.

    It returns the columns of ``schema``, with any number of rows.
    """
    share_package_with_workers(texts.sparkSession)
    for setting, value in TEXT_SETTINGS.items():
        texts.sparkSession.conf.set(setting, value)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                columns = function(part["doc_id"].to_pylist(), part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in schema], schema=schema
                )

    return texts.select("doc_id", "text").mapInArrow(run, from_arrow_schema(schema))


def join_ids(
    docs: DataFrame, ids: DataFrame, how: str, id_col: str = "doc_id", broadcast_rows: int = BROADCAST_ROWS,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Join documents with a written id list without moving their texts where possible.

    The list is measured first: up to ``broadcast_rows`` rows and
    ``BROADCAST_BYTES`` it is broadcast, beyond that both sides are shuffled.
    ``also`` names further columns that must be equal.
    """
    size = ids._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    fits = size <= BROADCAST_BYTES and ids.limit(broadcast_rows + 1).count() <= broadcast_rows
    ids = ids.withColumnRenamed("doc_id", id_col)
    return docs.join(F.broadcast(ids) if fits else ids, [id_col, *also], how)
