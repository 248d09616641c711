"""Column profiles and checks of the stored source payloads."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions import is_json_object_text, json_integer, json_objects, json_type
from pluvio.session import ensure_json_semantics, share_package_with_workers

RAW_COLUMNS = [
    "station_id",
    "datatype",
    "value",
    "event_time_ms",
    "attributes",
    "source_record",
    "ingestion_ts",
]


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column: NULL count and exact count of distinct non-NULL values.

    One pass: Spark rewrites the seven distinct counts into a single expand
    and two-level aggregation; arrays compare element by element in order.
    """
    aggs = []
    for c in RAW_COLUMNS:
        value = F.col(c)
        if c == "source_record":
            # Payloads are long: count distinct SHA-256 digests (32 bytes each) so
            # the shuffle after the partial aggregation does not carry the text.
            value = F.unhex(F.sha2(value, 256))
        aggs.append(F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}__nulls"))
        aggs.append(F.count_distinct(value).alias(f"{c}__distinct"))
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("null_count"), F.col(f"{c}__distinct").alias("distinct_count"))
            for c in RAW_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"count(DISTINCT {c})::BIGINT AS distinct_count FROM precip_raw"
    for c in RAW_COLUMNS
)


def source_key_drift(raw: DataFrame) -> DataFrame:
    """Every top-level key of the stored source records and how many rows carry it."""
    ensure_json_semantics(raw.sparkSession)
    objs = raw.where(is_json_object_text(F.col("source_record")))
    keys = objs.select(F.explode(F.array_distinct(F.json_object_keys("source_record"))).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))


SOURCE_KEY_DRIFT_SQL = """
SELECT key, count(*)::BIGINT AS rows
FROM (SELECT unnest(list_distinct(json_keys(source_record::JSON))) AS key FROM precip_raw
      WHERE json_valid(source_record) AND json_type(source_record::JSON) = 'OBJECT')
GROUP BY key
"""


def _string_field_mismatch(v, field: str, column: str):
    node = F.try_variant_get(v, f"$.{field}", "variant")
    kind = json_type(node)
    text = F.variant_get(node, "$", "string")
    matches = (
        F.when(node.isNull(), F.lit(False))
        .when(kind == "VOID", F.col(column).isNull())
        .when(kind == "STRING", F.coalesce(text == F.col(column), F.lit(False)))
        .otherwise(F.lit(False))
    )
    return ~matches


def source_record_mismatch(raw: DataFrame) -> DataFrame:
    """Rows whose stored station, datatype or value disagree with the kept payload."""
    ensure_json_semantics(raw.sparkSession)
    v = F.col("_v")
    ok = v.isNotNull()
    df = raw.select("station_id", "datatype", "value", F.explode_outer(json_objects(F.col("source_record"))).alias("_v"))
    value_read = json_integer(F.try_variant_get(v, "$.value", "variant"))
    value_mismatch = ~value_read.eqNullSafe(F.col("value"))
    return df.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(~ok).cast("bigint").alias("unparsable"),
        F.count_if(ok & _string_field_mismatch(v, "station", "station_id")).cast("bigint").alias("station_mismatch"),
        F.count_if(ok & _string_field_mismatch(v, "datatype", "datatype")).cast("bigint").alias("datatype_mismatch"),
        F.count_if(ok & value_mismatch).cast("bigint").alias("value_mismatch"),
    )


SOURCE_RECORD_MISMATCH_SQL = """
WITH r AS (
  SELECT *, CASE WHEN json_valid(source_record) THEN json_type(source_record::JSON) END = 'OBJECT' AS is_obj
  FROM precip_raw),
o AS (
  SELECT *,
    json_type(source_record::JSON, '$.station') AS st_t, json_extract_string(source_record, '$.station') AS st_v,
    json_type(source_record::JSON, '$.datatype') AS dt_t, json_extract_string(source_record, '$.datatype') AS dt_v,
    json_type(source_record::JSON, '$.value') AS v_t, json_extract_string(source_record, '$.value') AS v_s
  FROM r WHERE coalesce(is_obj, false)),
v AS (
  SELECT *, CASE
      WHEN v_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v_s AS BIGINT)
      WHEN v_t = 'DOUBLE' AND TRY_CAST(v_s AS DOUBLE) = floor(TRY_CAST(v_s AS DOUBLE))
           AND TRY_CAST(v_s AS DOUBLE) >= -9.223372036854775808e18
           AND TRY_CAST(v_s AS DOUBLE) < 9.223372036854775808e18 THEN TRY_CAST(TRY_CAST(v_s AS DOUBLE) AS BIGINT)
      WHEN v_t = 'VARCHAR' AND regexp_full_match(v_s, '[+-]?[0-9]+') THEN TRY_CAST(v_s AS BIGINT)
      WHEN v_t = 'BOOLEAN' THEN CASE WHEN v_s = 'true' THEN 1 ELSE 0 END
    END AS v_read
  FROM o)
SELECT (SELECT count(*) FROM precip_raw)::BIGINT AS rows_checked,
       (SELECT count(*) FROM r WHERE NOT coalesce(is_obj, false))::BIGINT AS unparsable,
       count(*) FILTER (WHERE NOT (CASE WHEN st_t IS NULL THEN false WHEN st_t = 'NULL' THEN station_id IS NULL
                                        WHEN st_t = 'VARCHAR' THEN coalesce(st_v = station_id, false) ELSE false END))::BIGINT
         AS station_mismatch,
       count(*) FILTER (WHERE NOT (CASE WHEN dt_t IS NULL THEN false WHEN dt_t = 'NULL' THEN datatype IS NULL
                                        WHEN dt_t = 'VARCHAR' THEN coalesce(dt_v = datatype, false) ELSE false END))::BIGINT
         AS datatype_mismatch,
       count(*) FILTER (WHERE v_read IS DISTINCT FROM value)::BIGINT AS value_mismatch
FROM v
"""


def _normal_form(ids: pd.Series) -> pd.Series:
    def fold(s: str) -> str:
        s = unicodedata.normalize("NFKC", s)
        s = "".join(ch for ch in s if unicodedata.category(ch) != "Cf")
        return s.strip().upper()

    return ids.map(fold)


station_normal_form = F.pandas_udf(_normal_form, T.StringType())
station_normal_form.__doc__ = (
    "Station id folded for matching: NFKC, format characters removed, "
    "Unicode white space trimmed, upper case."
)


def station_id_variants(raw: DataFrame) -> DataFrame:
    """Station ids that collide after folding case, spaces, invisible and compatibility characters.

    The Python fold runs once per distinct id (after a partial aggregation),
    never per raw row.
    """
    share_package_with_workers(raw.sparkSession)
    ids = raw.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.count(F.lit(1)).alias("rows"))
    folded = ids.withColumn("canonical", station_normal_form(F.col("station_id")))
    groups = folded.groupBy("canonical").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") >= 2)
    return folded.join(groups.select("canonical"), "canonical", "left_semi").select("canonical", "station_id", "rows")
