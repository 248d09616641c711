"""Work on long tables: the number of tasks grows with the rows, and whole rows are shuffled once."""

import pytest
from pyspark.sql import functions as F

from pluvio.learning.features import reading_features
from pluvio.operators import common, timeseries
from pluvio.plans.history import delivered_values
from pluvio.schemas import DAY_MS, PRECIP_RAW


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up readings: 99999 is missing, one row has no value."""
    rows = [("A", "PR15", value, time, [], None, 1) for value, time in (
        (99999, 0), (5, 10), (99999, 10), (99999, 20), (None, 30), (7, 40), (99999, DAY_MS), (8, DAY_MS + 5))]
    return spark.createDataFrame(rows, PRECIP_RAW)


@pytest.mark.parametrize("query", [timeseries.rolling_day_missing_share, timeseries._points, delivered_values])
def test_tasks_grow_with_the_rows(spark, monkeypatch, query):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 20)
    rows = spark.range(2_000).select(
        F.concat(F.lit("A"), F.col("id") % 3).alias("station_id"), F.concat(F.lit("PR"), F.col("id") % 2).alias("datatype"),
        F.col("id").alias("value"), (F.col("id") * DAY_MS).alias("event_time_ms"), F.col("id").alias("ingestion_ts"),
    )
    assert query(rows).rdd.getNumPartitions() >= 100


def test_previous_reading_time(raw):
    found = reading_features(raw).orderBy("event_time_ms", "label").collect()
    assert [(r.event_time_ms, r.prev_missing) for r in found] == [
        (0, -1.0), (10, 1.0), (10, 1.0), (20, 0.0), (40, 0.0), (DAY_MS, 0.0), (DAY_MS + 5, 1.0)]
    assert [r.hist_n for r in found] == [0.0] * 5 + [5.0] * 2
