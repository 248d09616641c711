"""Sanity checks on the raw readings and the stored metrics.

Each check is one aggregation pass (partial aggregation on every executor,
one tiny final merge), so it costs a single scan of the pruned columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import epoch_ms_to_timestamp
from pluvio.operators.common import is_missing


def row_count(raw: DataFrame) -> DataFrame:
    """``row_count``: all rows, repeats and NULLs included."""
    return raw.agg(F.count(F.lit(1)).alias("row_count"))


ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS row_count FROM precip_raw"


def required_fields(raw: DataFrame) -> DataFrame:
    """Rows lacking a station, datatype (NULL or ''), event time or ingestion time.

    Sums, not counts, so an empty table gives NULLs rather than zeros.
    """

    def flagged(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return raw.agg(
        flagged(F.col("station_id").isNull() | (F.col("station_id") == "")).alias("missing_station"),
        flagged(F.col("datatype").isNull() | (F.col("datatype") == "")).alias("missing_datatype"),
        flagged(F.col("event_time_ms").isNull()).alias("missing_event_time"),
        flagged(F.col("ingestion_ts").isNull()).alias("missing_ingestion_ts"),
    )


REQUIRED_FIELDS_SQL = """
SELECT sum(CASE WHEN station_id IS NULL OR station_id = '' THEN 1 ELSE 0 END)::BIGINT AS missing_station,
       sum(CASE WHEN datatype IS NULL OR datatype = '' THEN 1 ELSE 0 END)::BIGINT AS missing_datatype,
       sum(CASE WHEN event_time_ms IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_event_time,
       sum(CASE WHEN ingestion_ts IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_ingestion_ts
FROM precip_raw
"""


def event_time_range(raw: DataFrame) -> DataFrame:
    """Earliest and latest reading time, in whole seconds, as UTC timestamps."""
    return raw.agg(
        epoch_ms_to_timestamp(F.min("event_time_ms")).alias("min_event_time"),
        epoch_ms_to_timestamp(F.max("event_time_ms")).alias("max_event_time"),
    )


EVENT_TIME_RANGE_SQL = """
SELECT make_timestamp((min(event_time_ms) // 1000) * 1000000) AS min_event_time,
       make_timestamp((max(event_time_ms) // 1000) * 1000000) AS max_event_time
FROM precip_raw
"""


def sample_flagged_rows(raw: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows with a non-empty flag array, in a fixed order."""
    return (
        raw.where(F.size("attributes") > 0)
        .select("station_id", F.size("attributes").cast("bigint").alias("attr_len"))
        .orderBy(F.col("station_id").asc_nulls_first(), F.col("attr_len").asc())
        .limit(n)
    )


SAMPLE_FLAGGED_ROWS_SQL = """
SELECT station_id, len(attributes)::BIGINT AS attr_len FROM precip_raw
WHERE len(attributes) > 0
ORDER BY station_id ASC NULLS FIRST, attr_len ASC LIMIT 20
"""


def sentinel_share(raw: DataFrame) -> DataFrame:
    """Table-wide count and percentage of readings equal to the missing sentinel."""
    agg = raw.agg(
        F.sum(F.when(is_missing(), 1).otherwise(0)).cast("bigint").alias("missing_count"),
        F.count(F.lit(1)).alias("total_count"),
    )
    return agg.withColumn(
        "missing_pct", F.try_divide(F.col("missing_count").cast("double") * 100, F.col("total_count"))
    )


SENTINEL_SHARE_SQL = """
SELECT missing_count, total_count,
       CASE WHEN total_count = 0 THEN NULL ELSE missing_count::DOUBLE * 100 / total_count END AS missing_pct
FROM (SELECT sum(CASE WHEN value = 99999 THEN 1 ELSE 0 END)::BIGINT AS missing_count,
             count(*)::BIGINT AS total_count FROM precip_raw)
"""


def top_missing_stations(metrics: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` stored rows with the highest missing percentage (NULL last, ties by id)."""
    return (
        metrics.select("station_id", "missing_percentage", "total_observations", "missing_observations")
        .orderBy(F.col("missing_percentage").desc_nulls_last(), F.col("station_id").asc())
        .limit(n)
    )


TOP_MISSING_STATIONS_SQL = """
SELECT station_id, missing_percentage, total_observations, missing_observations
FROM station_missing_metrics
ORDER BY missing_percentage DESC NULLS LAST, station_id ASC LIMIT 50
"""


def percentage_bounds(metrics: DataFrame) -> DataFrame:
    """``out_of_bounds``: stored percentages below 0 or above 100 (NULL not counted)."""
    p = F.col("missing_percentage")
    return metrics.agg(F.count_if((p < 0) | (p > 100)).cast("bigint").alias("out_of_bounds"))


PERCENTAGE_BOUNDS_SQL = """
SELECT count(*) FILTER (WHERE missing_percentage < 0 OR missing_percentage > 100)::BIGINT AS out_of_bounds
FROM station_missing_metrics
"""


def missing_le_total(metrics: DataFrame) -> DataFrame:
    """``invalid_rows``: stored rows claiming more missing readings than readings."""
    return metrics.agg(
        F.count_if(F.col("missing_observations") > F.col("total_observations")).cast("bigint").alias("invalid_rows")
    )


MISSING_LE_TOTAL_SQL = """
SELECT count(*) FILTER (WHERE missing_observations > total_observations)::BIGINT AS invalid_rows
FROM station_missing_metrics
"""


def station_lookup(metrics: DataFrame, station_id: str) -> DataFrame:
    """The stored metrics row(s) of one station, matched exactly."""
    return metrics.where(F.col("station_id") == F.lit(station_id))


STATION_LOOKUP_SQL = "SELECT * FROM station_missing_metrics WHERE station_id = 'AGW:0000042'"


def _recount(raw: DataFrame) -> DataFrame:
    return raw.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("total_raw"), F.count_if(is_missing()).cast("bigint").alias("missing_raw")
    )


def reconcile_station_counts(raw: DataFrame, metrics: DataFrame) -> DataFrame:
    """Recount every station (NULL a group of its own) beside the stored counters.

    Both sides are one row per station after aggregation, so the join moves
    only per-station rows; the raw scan is aggregated map-side first.
    """
    stored = metrics.select("station_id", "total_observations", "missing_observations")
    return _recount(raw).join(stored, on="station_id", how="left")


RECONCILE_STATION_COUNTS_SQL = """
SELECT r.station_id, r.total_raw, r.missing_raw, m.total_observations, m.missing_observations
FROM (SELECT station_id, count(*)::BIGINT AS total_raw,
             count(*) FILTER (WHERE value = 99999)::BIGINT AS missing_raw
      FROM precip_raw GROUP BY station_id) r
LEFT JOIN station_missing_metrics m ON r.station_id = m.station_id
"""


def metrics_drift(raw: DataFrame, metrics: DataFrame) -> DataFrame:
    """Stations whose stored counters differ from a full recount, or exist on one side only."""
    recount = _recount(raw.where(F.col("station_id").isNotNull())).withColumnRenamed("station_id", "r_id")
    stored = metrics.select(
        F.col("station_id").alias("m_id"), "total_observations", "missing_observations"
    )
    joined = recount.join(stored, F.col("r_id") == F.col("m_id"), "full_outer")
    differs = (
        F.col("r_id").isNull()
        | F.col("m_id").isNull()
        | ~F.col("total_raw").eqNullSafe(F.col("total_observations"))
        | ~F.col("missing_raw").eqNullSafe(F.col("missing_observations"))
    )
    return joined.where(differs).select(
        F.coalesce("r_id", "m_id").alias("station_id"),
        "total_raw",
        "missing_raw",
        "total_observations",
        "missing_observations",
    )


METRICS_DRIFT_SQL = """
WITH r AS (SELECT station_id, count(*)::BIGINT AS total_raw,
                  count(*) FILTER (WHERE value = 99999)::BIGINT AS missing_raw
           FROM precip_raw WHERE station_id IS NOT NULL GROUP BY station_id)
SELECT coalesce(r.station_id, m.station_id) AS station_id, r.total_raw, r.missing_raw,
       m.total_observations, m.missing_observations
FROM r FULL OUTER JOIN station_missing_metrics m ON r.station_id = m.station_id
WHERE r.station_id IS NULL OR m.station_id IS NULL
   OR r.total_raw IS DISTINCT FROM m.total_observations
   OR r.missing_raw IS DISTINCT FROM m.missing_observations
"""
