"""The whole job in order: create tables, ingest, update metrics, maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pluvio.plans import incremental, ingest, maintenance
from pluvio.sources.lake import Lake

CORE_TABLES = ["precip_raw", "station_missing_metrics", "job_watermarks"]


def create_tables(lake: Lake) -> None:
    """Create each core table as an empty version unless it already exists."""
    for name in CORE_TABLES:
        if lake.current(name) is None and not lake.base_paths(name):
            lake.replace(name, lake.read(name))


def run_all(lake: Lake, pages: DataFrame, raw_table_name: str, as_of_ms: int) -> dict:
    """Run the steps in order; any error before maintenance stops the run."""
    create_tables(lake)
    report = ingest.ingest_pages(lake, pages)
    inc = incremental.run_incremental(lake)
    steps = maintenance.maintain(lake, raw_table_name, "precip_raw", as_of_ms)
    return {"ingest": report, "incremental": inc, "maintenance": steps}
