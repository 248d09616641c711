"""Streams: restart after new files land, and equality with the batch jobs."""

import os

from pyspark.sql import functions as F

from pluvio.operators.increments import updated_metrics
from pluvio.plans.ingest import ingest_pages
from pluvio.schemas import JOB_WATERMARKS, PRECIP_RAW, STATION_METRICS
from pluvio.session import new_run_dir
from pluvio.sources.lake import Lake
from pluvio.sources.tables import read_pages, read_table
from pluvio.streaming.ingest import run_ingest_stream
from pluvio.streaming.metrics import run_metrics_stream


def _key(rows, drop):
    return sorted(tuple(v for k, v in r.asDict().items() if k not in drop) for r in rows)


def test_metrics_stream_restarts_without_double_counting(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "precip_raw")
    landing = new_run_dir(spark, "landing")
    lake = Lake(spark, new_run_dir(spark, "stream-test"))
    stored = spark.createDataFrame([("RGN:0000017", 10, 5, 50.0, 1), ("ZZZ:0000001", 4, 0, 0.0, 1)], STATION_METRICS)
    lake.replace("station_missing_metrics", stored)
    lake.replace("job_watermarks", spark.createDataFrame([("station_missing_metrics", 0, 1)], JOB_WATERMARKS))
    h = F.pmod(F.hash("source_record", "event_time_ms"), F.lit(3))
    raw.where(h == 0).write.parquet(f"{landing}/part=0")
    run_metrics_stream(lake, landing, max_files=1)
    raw.where(h == 1).write.parquet(f"{landing}/part=1")
    raw.where(h == 2).write.parquet(f"{landing}/part=2")
    got = run_metrics_stream(lake, landing, max_files=1).collect()
    marks = spark.createDataFrame([("station_missing_metrics", 0, 1)], JOB_WATERMARKS)
    exp = updated_metrics(raw, stored, marks, run_ms=0).collect()
    assert _key(got, {"last_updated_ts"}) == _key(exp, {"last_updated_ts"})


def test_ingest_stream_matches_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    pages = read_pages(spark, folder).drop("page_row")
    landing = new_run_dir(spark, "landing")
    # Split each run's pages over two files so runs complete across micro-batches.
    pages.where(F.col("req_offset") == 1).write.parquet(f"{landing}/part=a")
    lake = Lake(spark, new_run_dir(spark, "stream-test"))
    first = run_ingest_stream(lake, landing, max_files=1).count()
    pages.where(F.col("req_offset") != 1).write.parquet(f"{landing}/part=b")
    streamed = run_ingest_stream(lake, landing, max_files=1).collect()
    batch_lake = Lake(spark, new_run_dir(spark, "batch-test"))
    report = ingest_pages(batch_lake, read_pages(spark, folder))
    batch = batch_lake.read("precip_raw").collect()
    assert first <= len(streamed)
    assert _key(streamed, {"ingestion_ts"}) == _key(batch, {"ingestion_ts"})
    assert report.ingested == len(batch)
    assert spark.createDataFrame([], PRECIP_RAW).count() == 0
