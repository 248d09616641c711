"""Quality-flag statistics over the stored flag arrays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.common import is_missing


def _tokens(raw: DataFrame) -> DataFrame:
    """One row per non-NULL array element, marking the first occurrence in its array.

    ``first`` lets one pass count both occurrences and rows containing a token
    without a row identifier or a second explode.
    """
    exploded = raw.select("value", "attributes", F.posexplode("attributes").alias("pos", "token"))
    return exploded.where(F.col("token").isNotNull()).select(
        "token",
        "value",
        ((F.array_position("attributes", F.col("token")) - 1) == F.col("pos")).alias("first"),
    )


def token_counts(raw: DataFrame) -> DataFrame:
    """Per flag token: occurrences and rows whose array contains it."""
    return _tokens(raw).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("first").cast("bigint").alias("rows")
    )


TOKEN_COUNTS_SQL = """
WITH t AS (SELECT unnest(attributes) AS token, generate_subscripts(attributes, 1) AS pos, attributes FROM precip_raw)
SELECT token, count(*)::BIGINT AS occurrences,
       count(*) FILTER (WHERE list_position(attributes, token) = pos)::BIGINT AS rows
FROM t WHERE token IS NOT NULL GROUP BY token
"""


def missing_association(raw: DataFrame) -> DataFrame:
    """Per flag token: rows carrying it, how many are missing, and the share."""
    return (
        _tokens(raw)
        .where("first")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_missing()).cast("bigint").alias("missing_rows"))
        .withColumn("missing_share", F.col("missing_rows").cast("double") / F.col("rows"))
    )


MISSING_ASSOCIATION_SQL = """
WITH t AS (SELECT unnest(attributes) AS token, generate_subscripts(attributes, 1) AS pos, attributes, value
           FROM precip_raw)
SELECT token, count(*)::BIGINT AS rows, count(*) FILTER (WHERE value = 99999)::BIGINT AS missing_rows,
       (count(*) FILTER (WHERE value = 99999))::DOUBLE / count(*) AS missing_share
FROM t WHERE token IS NOT NULL AND list_position(attributes, token) = pos GROUP BY token
"""
