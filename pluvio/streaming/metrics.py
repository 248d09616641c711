"""Per-station missing metrics kept current by a restartable stream over raw rows.

The stream reads raw rows as they land, keeps two counters per station as
streaming state (complete mode; the state is one row per station), and in
``foreachBatch`` publishes ``stored metrics at stream start + counts so far``
as a new metrics version together with the cursor.  Because each batch
carries the cumulative counts, replaying a batch after a failure rewrites the
same result: publishing is idempotent and nothing is counted twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.common import is_missing
from pluvio.operators.increments import apply_increment
from pluvio.plans.incremental import read_cursor, repair_cursor, write_cursor
from pluvio.schemas import METRICS_JOB, PRECIP_RAW
from pluvio.session import start_with_state_partitions
from pluvio.sources.lake import Lake


def raw_stream(spark: SparkSession, path: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PRECIP_RAW)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def start_metrics_stream(lake: Lake, raw: DataFrame, checkpoint: str, job_name: str = METRICS_JOB,
                         available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``."""
    repair_cursor(lake, job_name)
    # The stream's starting point (stored metrics version and cursor) is fixed at its
    # first start and kept inside its checkpoint folder, so a restart resumes from the
    # same base whatever was published in between, and removing the checkpoint for a
    # fresh start removes the base with it.
    current = lake.current("station_missing_metrics")
    base = lake.put_json_once(
        f"{checkpoint}/pluvio_base.json",
        {"version": current.number if current else 0, "lo": read_cursor(lake, job_name)},
    )
    base_version, lo = int(base["version"]), int(base["lo"])
    ts = F.col("ingestion_ts")
    counts = (
        raw.where(ts.isNotNull() & (ts > F.lit(lo)) & F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("total_new"),
            F.count_if(is_missing()).cast("bigint").alias("missing_new"),
            F.max(ts).alias("max_ts"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        cur = lake.current("station_missing_metrics")
        if cur is not None and cur.props.get("stream_batch", -1) >= batch_id and cur.props.get("stream_base") == base_version:
            return
        batch = batch.persist()
        hi = batch.agg(F.max("max_ts")).first()[0]
        if hi is None:
            batch.unpersist()
            return
        run_ms = int(time.time() * 1000)
        stored = lake.read_version("station_missing_metrics", base_version)
        new = apply_increment(stored, batch.drop("max_ts"), run_ms)
        version = lake.replace(
            "station_missing_metrics",
            new,
            {"cursor": int(hi), "stream_base": base_version, "stream_lo": lo, "stream_batch": batch_id},
        )
        write_cursor(lake, int(hi), version.number, job_name, run_ms)
        batch.unpersist()

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(lake.spark, writer.start)


def run_metrics_stream(lake: Lake, raw_path: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Drain everything available through the stream and return the published metrics."""
    query = start_metrics_stream(
        lake, raw_stream(lake.spark, raw_path, glob, max_files), f"{lake.root}/_streams/metrics"
    )
    query.awaitTermination()
    return lake.read("station_missing_metrics")
