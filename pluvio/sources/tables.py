"""Reading the given tables with explicit schemas."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pluvio.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of a given table: one Parquet dataset per name in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The same location for a stream: written as a pattern, which fits one file and a folder of files alike."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a given table with its declared schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fetched API pages with their physical rows' identity."""
    return with_page_row(read_table(spark, data_dir, "api_pages"))


def with_page_row(pages: DataFrame) -> DataFrame:
    """Add ``page_row``, the identity (file and row index) of a row read from Parquet.

    Logged copies of one request share a ``fetch_id``; ``page_row`` lets the
    landing step keep exactly one copy without shuffling page bodies.
    """
    return pages.selectExpr("*", "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS page_row")


def local_rows(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A few rows of the driver as a DataFrame; through Arrow, so no Python worker has to pass them on."""
    columns = [pa.array([row[i] for row in rows]) for i in range(len(schema))]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema).coalesce(1)
