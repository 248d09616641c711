"""Shared expressions for counting readings and missing readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.schemas import MISSING_SENTINEL


def is_missing(value: Column | None = None) -> Column:
    """True when the reading equals the missing sentinel; NULL values are not missing."""
    value = F.col("value") if value is None else value
    return F.coalesce(value == F.lit(MISSING_SENTINEL), F.lit(False))


def missing_percentage(missing: Column, total: Column) -> Column:
    """100 * missing / total as a double; 0.0 when the total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(missing.cast("double") * 100 / total)


def scalar(df: DataFrame) -> Column:
    """A one-row, one-column DataFrame as a scalar subquery Column (evaluated once, lazily)."""
    return df.scalar()


#: Rows that one task sorts or groups at once.
ROWS_PER_TASK = 1_000_000


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` to a number of tasks that grows with the table.

    Grouping and windows over these keys then need no further shuffle, and the memory of a
    task does not depend on the table's size.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK)
    return rows.repartition(tasks, *keys)
