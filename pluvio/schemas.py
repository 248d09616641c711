"""Schemas of the lake tables, always passed explicitly when reading."""

from pyspark.sql import types as T

#: Value of ``precip_raw.value`` that marks a missing reading.
MISSING_SENTINEL = 99999

#: Job name under which the missing-metrics job keeps its cursor.
METRICS_JOB = "station_missing_metrics"

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

PRECIP_RAW = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("event_time_ms", T.LongType()),
        T.StructField("attributes", T.ArrayType(T.StringType())),
        T.StructField("source_record", T.StringType()),
        T.StructField("ingestion_ts", T.LongType()),
    ]
)

LIVE_READINGS = T.StructType([f for f in PRECIP_RAW.fields if f.name != "source_record"])

STATION_METRICS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("total_observations", T.LongType()),
        T.StructField("missing_observations", T.LongType()),
        T.StructField("missing_percentage", T.DoubleType()),
        T.StructField("last_updated_ts", T.LongType()),
    ]
)

JOB_WATERMARKS = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("last_processed_ingestion_ts", T.LongType()),
        T.StructField("updated_ts", T.LongType()),
    ]
)

API_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("req_offset", T.LongType()),
        T.StructField("req_limit", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLE_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("committed_ms", T.LongType()),
        T.StructField("operation", T.StringType()),
    ]
)

SNAPSHOT_FILES = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
    ]
)

STORAGE_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_ms", T.LongType()),
    ]
)

LANDED_RECORDS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("req_offset", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("record", T.StringType()),
    ]
)

QUARANTINED_RECORDS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("req_offset", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("record", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)

#: Values of each reading with the loads between which they were held to be right.
READING_HISTORY = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("event_time_ms", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("known_from", T.LongType()),
        T.StructField("known_to", T.LongType()),
    ]
)

#: Fetch runs whose records are in the raw table, with the UTC day each run ended.
INGESTED_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_day", T.DateType()),
        T.StructField("ingestion_ts", T.LongType()),
        T.StructField("ingested", T.LongType()),
        T.StructField("invalid", T.LongType()),
    ]
)

#: What the daily job did for each UTC day.
DAILY_RUNS = T.StructType(
    [
        T.StructField("run_day", T.DateType()),
        T.StructField("completed_runs", T.LongType()),
        T.StructField("failed_runs", T.LongType()),
        T.StructField("ingested", T.LongType()),
        T.StructField("invalid", T.LongType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("counted_rows", T.LongType()),
        T.StructField("stations", T.LongType()),
    ]
)

TABLES = {
    "precip_raw": PRECIP_RAW,
    "live_readings": LIVE_READINGS,
    "station_missing_metrics": STATION_METRICS,
    "job_watermarks": JOB_WATERMARKS,
    "api_pages": API_PAGES,
    "table_snapshots": TABLE_SNAPSHOTS,
    "snapshot_files": SNAPSHOT_FILES,
    "storage_files": STORAGE_FILES,
    "quarantined_records": QUARANTINED_RECORDS,
    "reading_history": READING_HISTORY,
    "ingested_runs": INGESTED_RUNS,
    "daily_runs": DAILY_RUNS,
}
