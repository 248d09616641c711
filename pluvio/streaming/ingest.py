"""Ingest fetched pages continuously as they land.

Each micro-batch appends its page rows to the ``landed_pages`` lake table,
recomputes which of their fetch runs have a complete walk over everything landed so
far, and ingests the runs that completed and were not ingested before.  Each
table carries the last batch written to it, so a batch replayed after a
failure skips the writes it already made: no record is lost or appended
twice.  A run whose walk never completes is never ingested.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.records import checked, valid_rows
from pluvio.schemas import API_PAGES, INGESTED_RUNS, PRECIP_RAW
from pluvio.sources.lake import Lake
from pluvio.sources.pages import land_records, page_metadata, run_walks
from pluvio.sources.tables import with_page_row


STREAM = "page-stream"


def ingest_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Land one micro-batch of pages and ingest the runs it completes.

    Work per batch is bounded by the runs it touches, not by everything landed so far:

    * the batch's pages are appended to ``landed_pages`` and only they are
      parsed, their per-page metadata appended to ``page_index``;
    * the walk runs over the index rows (one small row per page) of the runs
      with new pages, re-choosing the lowest usable attempt per offset;
    * bodies are read back only from the files that hold pages of the runs
      completing now.

    Order of writes: landed pages, page index, the ids of the runs this
    batch completes (``ingested_runs``), then their readings.  A replayed batch
    redoes only what is missing and ingests exactly the runs it recorded the first time.
    """

    def folder(name: str, rows: Callable[[], DataFrame], props: Callable[[str], dict] = lambda path: {}) -> str:
        """The folder of this batch in a table, written and added unless it is there."""
        last = lake.last_step(name, STREAM)
        if last.get("batch", -1) >= batch_id:
            return last["folder"]
        path = lake.write_data(name, rows())
        lake.append_folder(name, path, props(path), {STREAM: {"batch": batch_id, "folder": path}})
        return path

    read = lake.spark.read
    landed = folder("landed_pages", lambda: batch.select([f.name for f in API_PAGES.fields]))
    landed = with_page_row(read.schema(API_PAGES).parquet(landed))
    folder("page_index", lambda: page_metadata(landed))
    index = (
        lake.read("page_index").join(landed.select("run_id").distinct(), "run_id", "left_semi")
        .groupBy("run_id", "req_offset")
        .agg(F.min(F.struct("attempt", "fetch_id", "row_key", "req_limit", "n_records", "reported_count")).alias("p"))
        .select("run_id", "req_offset", "p.*")
    )

    def completed() -> DataFrame:
        runs = run_walks(index.select("run_id"), index).where("completed").select("run_id")
        known = lake.read("ingested_runs").select("run_id")
        unknown = [F.lit(None).cast(f.dataType).alias(f.name) for f in INGESTED_RUNS.fields[1:]]
        return runs.join(known, "run_id", "left_anti").select("run_id", *unknown)

    runs = read.schema(INGESTED_RUNS).parquet(folder("ingested_runs", completed)).select("run_id")
    if runs.isEmpty():
        return
    stamp = max(int(time.time() * 1000), lake.high_mark("precip_raw") + 1)

    def readings() -> DataFrame:
        run_index = index.join(runs, "run_id", "left_semi")
        # Only the landed files holding these runs' pages are read back for their bodies.
        files = [r[0] for r in run_index.select("row_key.file").distinct().collect()]
        pages = with_page_row(read.schema(API_PAGES).parquet(*files)).join(runs, "run_id", "left_semi")
        return valid_rows(checked(land_records(pages, index=run_index)), stamp)

    folder("precip_raw", readings, lambda path: {"appended": path, "ingestion_ts": stamp, "high_mark": stamp})


def run_ingest_stream(lake: Lake, pages_path: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Drain the landed page files through the stream; return every row the stream has appended."""
    reader = lake.spark.readStream.schema(API_PAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.parquet(pages_path)
        .writeStream.option("checkpointLocation", f"{lake.root}/_streams/ingest")
        .foreachBatch(lambda df, bid: ingest_batch(lake, df, bid))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Compaction hands the properties of a version on, so a folder can be named twice.
    appended = {v.props["appended"] for v in lake.versions("precip_raw") if "appended" in v.props}
    if not appended:
        return lake.spark.createDataFrame([], PRECIP_RAW)
    return lake.spark.read.schema(PRECIP_RAW).parquet(*appended)
