"""The incremental missing-metrics job over a versioned lake.

Counts and cursor are published together: the new metrics version records
the cursor it covers in its manifest, then the cursor table is rewritten and
records which metrics version it acknowledges.  If a run stops between the
two writes, the next run first repairs the cursor from the metrics manifest,
so no increment is counted twice or lost.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pluvio.operators.increments import advanced_cursor_rows, apply_increment, increment_counts
from pluvio.schemas import METRICS_JOB
from pluvio.sources.lake import Lake


@dataclass
class IncrementalReport:
    lo: int
    hi: int
    stations: int
    published: bool
    rows: int = 0
    #: Rows of the metrics table afterwards, if it was published.
    table_rows: int | None = None


def _scalar(df: DataFrame) -> int:
    return int(df.first()[0] or 0)


def repair_cursor(lake: Lake, job_name: str = METRICS_JOB) -> None:
    """Bring the cursor table up to the last published metrics version."""
    metrics = lake.current("station_missing_metrics")
    if metrics is None or "cursor" not in metrics.props:
        return
    marks = lake.current("job_watermarks")
    acknowledged = marks.props.get("metrics_version", 0) if marks else 0
    if acknowledged < metrics.number:
        write_cursor(lake, int(metrics.props["cursor"]), metrics.number, job_name)


def write_cursor(lake: Lake, cursor: int, metrics_version: int | None = None, job_name: str = METRICS_JOB,
                 run_ms: int | None = None) -> None:
    """Move the job's cursor and acknowledge a metrics version (the current one if none is named).

    Without the acknowledgement the next run would take the metrics for newer
    than the cursor and put it back.
    """
    run_ms = int(time.time() * 1000) if run_ms is None else run_ms
    if metrics_version is None and (metrics := lake.current("station_missing_metrics")):
        metrics_version = metrics.number
    rows = advanced_cursor_rows(lake.read("job_watermarks"), F.lit(cursor), run_ms, job_name)
    props = {"metrics_version": metrics_version} if metrics_version else {}
    lake.replace("job_watermarks", rows.coalesce(1), props)


def read_cursor(lake: Lake, job_name: str = METRICS_JOB) -> int:
    marks = lake.read("job_watermarks").where(F.col("job_name") == F.lit(job_name))
    return _scalar(marks.agg(F.coalesce(F.max("last_processed_ingestion_ts"), F.lit(0))))


def run_incremental(lake: Lake, run_ms: int | None = None, job_name: str = METRICS_JOB,
                    stop_after_metrics: bool = False,
                    record: Callable[[int], dict[str, dict]] = lambda rows: {}) -> IncrementalReport:
    """Add raw rows ingested after the cursor to the stored counters, then advance the cursor.

    ``record`` says what the new metrics version notes for its writers, from the number of counted rows.

    Only ``lo`` and ``hi`` reach the driver.  When nothing is new the tables
    stay as they are; when rows are new but none has a station, only the
    cursor moves.
    """
    run_ms = int(time.time() * 1000) if run_ms is None else run_ms
    repair_cursor(lake, job_name)
    lo = read_cursor(lake, job_name)
    raw = lake.read("precip_raw")
    hi = lake.high_mark("precip_raw")
    if hi <= lo:
        return IncrementalReport(lo, hi, 0, False)
    obs = Observation("increment")
    inc = increment_counts(raw, F.lit(lo), F.lit(hi)).observe(
        obs, F.count(F.lit(1)).alias("stations"), F.sum("total_new").alias("rows")
    )
    size = Observation("metrics")
    new = apply_increment(lake.read("station_missing_metrics"), inc, run_ms).observe(size, F.count(F.lit(1)).alias("rows"))
    # One pass: the increment is aggregated while the new metrics are written.
    path = lake.write_data("station_missing_metrics", new)
    stations = int(obs.get.get("stations", 0) or 0)
    if stations == 0:
        write_cursor(lake, hi, None, job_name, run_ms)
        return IncrementalReport(lo, hi, 0, False)
    rows = int(obs.get["rows"])
    version = lake.commit("station_missing_metrics", [path], {"cursor": hi, "lo": lo}, record(rows))
    if not stop_after_metrics:
        write_cursor(lake, hi, version.number, job_name, run_ms)
    return IncrementalReport(lo, hi, stations, True, rows, int(size.get["rows"]))
