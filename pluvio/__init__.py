"""pluvio: a Spark-native lake pipeline for precipitation readings.

The package ingests paged JSON feeds of station readings, normalises and
validates them with built-in Spark expressions, appends them to versioned
Parquet tables, keeps per-station missing-reading metrics current from new
rows only (as a batch job or a Structured Streaming query), and provides
data-quality checks, reconciliation reports and table upkeep.

Modules:
    schemas      table schemas as Spark ``StructType``s
    session      session defaults and the shared scratch folder
    functions    column expressions (flag splitting, ISO-8601 parsing, ...)
    sources      input tables, the versioned lake layout and the paged API
    operators    DataFrame -> DataFrame building blocks
    plans        composite jobs with side effects (ingest, metrics, upkeep)
    streaming    Structured Streaming forms of the jobs
    learning     MLlib classifier, station clustering and next-day forecast
    queries      one ``(spark, data_dir) -> DataFrame`` function per report

Run ``python -m pluvio --list`` for the reports and jobs available from the
command line.
"""

__version__ = "0.1.0"
