"""Validating and normalising source records into raw-table rows.

A record is valid when it is a JSON object whose ``station`` and
``datatype`` are non-empty strings, whose ``value`` is an integer in one of
the accepted forms, whose ``date`` is a valid ISO-8601 instant, and whose
``attributes`` is absent, null or a string.  Extra keys are allowed.  All
checks are built-in Spark expressions over the record's variant form.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions import json_integer, json_type, split_flags, with_epoch_ms
from pluvio.session import ensure_json_semantics

RAW_COLUMNS = ["station_id", "datatype", "value", "event_time_ms", "attributes", "source_record", "ingestion_ts"]


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def checked(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Adds the normalised columns and ``reasons``: the sorted labels of failed rules.

    The record is parsed once; its fields are pulled out in one projection
    and every rule then reads those columns.
    """
    ensure_json_semantics(records.sparkSession)
    p = "__rec_"
    v = F.try_parse_json(F.col(record_col))
    parsed = records.withColumn(p + "v", v)
    v = F.col(p + "v")
    fields = {name: _field(v, name) for name in ("station", "datatype", "value", "date", "attributes")}
    staged = parsed.withColumns(
        {p + "is_object": F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))}
        | {p + name + "_kind": json_type(node) for name, node in fields.items()}
        | {p + name + "_text": F.variant_get(node, "$", "string") for name, node in fields.items() if name != "value"}
        | {p + "value": json_integer(fields["value"])}
    )

    def col(name):
        return F.col(p + name)

    def string_ok(name):
        return F.coalesce((col(name + "_kind") == "STRING") & (F.length(col(name + "_text")) > 0), F.lit(False))

    staged = staged.withColumn(p + "date_str", F.when(col("date_kind") == "STRING", col("date_text")))
    staged = with_epoch_ms(staged, p + "date_str", p + "event_ms")
    attr_kind = col("attributes_kind")
    attr_ok = attr_kind.isNull() | attr_kind.isin("VOID", "STRING")
    labels = F.array(
        F.when(~string_ok("station"), F.lit("station")),
        F.when(~string_ok("datatype"), F.lit("datatype")),
        F.when(col("value").isNull(), F.lit("value")),
        F.when(col("event_ms").isNull(), F.lit("date")),
        F.when(~attr_ok, F.lit("attributes")),
    )
    reasons = F.when(~col("is_object"), F.array(F.lit("not_object"))).otherwise(F.array_sort(F.array_compact(labels)))
    out = staged.select(
        "*",
        col("station_text").alias("station_id"),
        col("datatype_text").alias("datatype"),
        col("value").alias("value"),
        col("event_ms").alias("event_time_ms"),
        split_flags(F.when(attr_kind == "STRING", col("attributes_text"))).alias("attributes"),
        F.col(record_col).alias("source_record"),
        reasons.alias("reasons"),
    )
    out = out.drop(*[c for c in out.columns if c.startswith(p)])
    return _barrier(out)


def _barrier(df: DataFrame) -> DataFrame:
    """Re-emit each row through a one-row generator.

    Filters on the result (such as ``size(reasons) = 0``) are not pushed
    below a generator's output, so the optimizer does not substitute the
    staged parse into the predicate; otherwise every alias reference is
    inlined and the predicate grows exponentially with the number of stages.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def valid_rows(checked_df: DataFrame, ingestion_ts: Column | int) -> DataFrame:
    """The raw-table rows of the valid records, stamped with ``ingestion_ts``."""
    stamp = ingestion_ts if isinstance(ingestion_ts, Column) else F.lit(ingestion_ts)
    return checked_df.where(F.size("reasons") == 0).select(
        "station_id", "datatype", "value", "event_time_ms", "attributes", "source_record",
        stamp.cast("bigint").alias("ingestion_ts"),
    )


def invalid_rows(checked_df: DataFrame) -> DataFrame:
    """Rejected records with the reasons they failed."""
    return checked_df.where(F.size("reasons") > 0).select("run_id", "req_offset", "position", "record", "reasons")
