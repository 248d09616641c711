"""From fetched API pages to source records, following the API's paging rules.

A fetch run pages through one dataset and date range: offsets 1, 1+L, 1+2L,
... where L is the page size.  At each offset the page used is the first
attempt (lowest ``attempt``) that returned status 200 with a body that
parses as a JSON object.  The walk stops after the first page holding fewer
than L records; a run completes only if every offset up to that page has a
usable response, otherwise it failed and yields nothing.

The walk is computed with aggregations, not a loop per run:

* ``first_short`` -- the smallest page index with fewer than L records;
* ``first_gap``   -- the smallest page index without a usable page, found by
  an anti-join of the candidates {0} U {k+1} against the pages present.

A run completed when ``first_short < first_gap``.  Only page metadata (ids,
counts) flows through these steps; page bodies are read once more, for the
selected pages only, joined by physical row so logged copies count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import is_json_object_text, json_objects
from pluvio.session import ensure_json_semantics

_RESULTS = "array<variant>"


def _parsed(pages: DataFrame) -> DataFrame:
    """Pages with a usable response, with their results array as variants."""
    ensure_json_semantics(pages.sparkSession)
    usable = pages.where("http_status = 200").withColumn("_v", F.explode(json_objects(F.col("body"))))
    return usable.withColumn("_results", F.try_variant_get(F.col("_v"), "$.results", _RESULTS))


def _row_key(pages: DataFrame):
    return F.col("page_row") if "page_row" in pages.columns else F.struct(F.col("fetch_id").alias("fetch_id"))


def page_metadata(pages: DataFrame) -> DataFrame:
    """Per (run, offset): the page used -- lowest attempt among usable responses."""
    parsed = _parsed(pages).select(
        "run_id",
        "req_offset",
        "req_limit",
        "attempt",
        "fetch_id",
        _row_key(pages).alias("row_key"),
        F.coalesce(F.size("_results"), F.lit(0)).cast("bigint").alias("n_records"),
        F.try_variant_get(F.col("_v"), "$.metadata.resultset.count", "bigint").alias("reported_count"),
    )
    best = F.min(F.struct("attempt", "fetch_id", "row_key", "req_limit", "n_records", "reported_count"))
    return parsed.groupBy("run_id", "req_offset").agg(best.alias("p")).select("run_id", "req_offset", "p.*")


def page_index(pages: DataFrame) -> DataFrame:
    """:func:`page_metadata`, materialised once.

    It holds one small row per (run, offset) and feeds the walk, the plan,
    the audit and the page selection; checkpointing it means page bodies are
    parsed once here and once more only for the pages that are landed.
    """
    from pluvio.session import checkpoint_root

    checkpoint_root(pages.sparkSession)
    return page_metadata(pages).checkpoint(eager=True)


def run_walks(pages: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Per run: page size, pages walked, whether it completed, and the stop page index."""
    chosen = page_index(pages) if index is None else index
    first = chosen.where(F.col("req_offset") == 1).select(
        "run_id", F.col("req_limit").cast("bigint").alias("L"), F.col("reported_count")
    )
    grid = (
        chosen.join(first.select("run_id", "L"), "run_id")
        .where((F.col("L") > 0) & ((F.col("req_offset") - 1) % F.col("L") == 0))
        .select("run_id", "L", ((F.col("req_offset") - 1) / F.col("L")).cast("bigint").alias("k"), "n_records",
                "row_key", "req_offset")
    )
    short = grid.where(F.col("n_records") < F.col("L")).groupBy("run_id").agg(F.min("k").alias("first_short"))
    candidates = grid.select("run_id", (F.col("k") + 1).alias("k")).unionByName(first.select("run_id", F.lit(0).cast("bigint").alias("k")))
    gaps = (
        candidates.join(grid.select("run_id", "k"), ["run_id", "k"], "left_anti")
        .groupBy("run_id")
        .agg(F.min("k").alias("first_gap"))
    )
    runs = pages.select("run_id").distinct()
    walks = (
        runs.join(first, "run_id", "left")
        .join(short, "run_id", "left")
        .join(gaps, "run_id", "left")
        .withColumn("first_gap", F.coalesce("first_gap", F.lit(0).cast("bigint")))
    )
    completed = F.coalesce(F.col("first_short") < F.col("first_gap"), F.lit(False))
    return walks.select(
        "run_id",
        "L",
        "reported_count",
        completed.alias("completed"),
        F.when(completed, F.col("first_short") + 1).otherwise(F.col("first_gap")).cast("bigint").alias("pages"),
        F.when(completed, F.col("first_short")).alias("last_k"),
    )


def selected_pages(pages: DataFrame, walks: DataFrame | None = None, index: DataFrame | None = None) -> DataFrame:
    """Row keys of the pages that make up completed runs (one per walked offset)."""
    chosen = page_index(pages) if index is None else index
    walks = run_walks(pages, chosen) if walks is None else walks
    done = walks.where("completed").select("run_id", "L", "last_k")
    return (
        chosen.join(done, "run_id")
        .where(((F.col("req_offset") - 1) % F.col("L") == 0) & (((F.col("req_offset") - 1) / F.col("L")) <= F.col("last_k")))
        .select("run_id", "req_offset", "row_key", "n_records")
    )


def land_records(pages: DataFrame, walks: DataFrame | None = None, index: DataFrame | None = None,
                 kept: Sequence[str] = ()) -> DataFrame:
    """One row per source record of every completed run: run, offset, position, JSON text and columns ``kept`` of its page.

    Each record keeps its JSON text as parsed, so strings stay quoted and
    objects keep all their keys.
    """
    keys = selected_pages(pages, walks, index).select("row_key")
    # One shuffle of the bodies serves the join and spreads pages before they explode into records.
    body_rows = pages.withColumn("row_key", _row_key(pages)).repartition("row_key").join(keys, "row_key", "left_semi")
    if "page_row" not in pages.columns:
        # Without a physical row id, logged copies (same fetch_id) are dropped here.
        body_rows = body_rows.dropDuplicates(["fetch_id"])
    parsed = _parsed(body_rows)
    return parsed.select(
        "run_id", "req_offset", *kept, F.posexplode("_results").alias("position", "_rec")
    ).select(
        "run_id", "req_offset", F.col("position").cast("int").alias("position"), F.to_json("_rec").alias("record"), *kept
    )


def offset_plan(pages: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Planned offsets per run from its first page's reported count.

    ceil(count / L) pages, plus one more when the count is a positive
    multiple of L (paging only stops on a short page); a count of 0 plans
    offset 1 only.  Runs without a usable first page get no rows.
    """
    first = (page_metadata(pages) if index is None else index).where(F.col("req_offset") == 1)
    count = F.greatest(F.coalesce(F.col("reported_count"), F.lit(0)), F.lit(0))
    L = F.col("req_limit").cast("bigint")
    n = F.when(count == 0, F.lit(1)).when(count % L == 0, count / L + 1).otherwise(F.ceil(count / L))
    return first.where(L > 0).select(
        "run_id", F.explode(F.sequence(F.lit(0).cast("bigint"), n.cast("bigint") - 1)).alias("k"), L.alias("L")
    ).select("run_id", (F.lit(1) + F.col("k") * F.col("L")).alias("req_offset"))


def delivered_records(pages: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Per completed run: records its walked pages hold, from the page index (no body parsing)."""
    chosen = page_index(pages) if index is None else index
    return selected_pages(pages, index=chosen).groupBy("run_id").agg(
        F.sum("n_records").cast("bigint").alias("delivered")
    )


OFFSET_PLAN_SQL = """
WITH p AS (SELECT DISTINCT ON (fetch_id) * FROM api_pages),
ok AS (SELECT * FROM p WHERE req_offset = 1 AND http_status = 200
         AND CASE WHEN json_valid(body) THEN json_type(body::JSON) END = 'OBJECT'),
f AS (SELECT run_id, arg_min(body, attempt) AS body, arg_min(req_limit, attempt)::BIGINT AS l
      FROM ok GROUP BY run_id),
c AS (SELECT run_id, l, greatest(coalesce(TRY_CAST(json_extract_string(body, '$.metadata.resultset.count') AS BIGINT), 0), 0) AS n
      FROM f WHERE l > 0)
SELECT run_id, (1 + k * l)::BIGINT AS req_offset
FROM (SELECT run_id, l, unnest(range(0, CASE WHEN n = 0 THEN 1 WHEN n % l = 0 THEN n // l + 1
                                             ELSE (n + l - 1) // l END)) AS k FROM c)
"""


def run_audit(pages: DataFrame, records_per_run: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Per run: attempts, failures, offsets, reported count, records delivered, completion."""
    ok = F.coalesce((F.col("http_status") == 200) & is_json_object_text(F.col("body")), F.lit(False))
    # Flag first, then drop logged copies: only ids and flags are shuffled, not bodies.
    attempts = pages.select("fetch_id", "run_id", "req_offset", ok.alias("ok")).dropDuplicates(["fetch_id"])
    stats = attempts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("ok")).cast("bigint").alias("failed_attempts"),
        F.count_distinct("req_offset").alias("offsets"),
    )
    walks = run_walks(pages, index)
    return (
        stats.join(walks, "run_id", "left")
        .join(records_per_run, "run_id", "left")
        .select(
            "run_id",
            "attempts",
            "failed_attempts",
            "offsets",
            "reported_count",
            F.when(F.col("completed"), F.coalesce("delivered", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("delivered"),
            F.coalesce("completed", F.lit(False)).alias("completed"),
        )
    )


RUN_AUDIT_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT ON (fetch_id) * FROM api_pages),
flag AS (SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) END = 'OBJECT',
                             false) AS ok
         FROM p),
pg AS (SELECT run_id, req_offset, arg_min(body, attempt) AS body, arg_min(req_limit, attempt)::BIGINT AS lim
       FROM flag WHERE ok GROUP BY run_id, req_offset),
pn AS (SELECT run_id, req_offset, lim, body,
              coalesce(CASE WHEN json_type(body::JSON, '$.results') = 'ARRAY'
                            THEN json_array_length(body::JSON, '$.results') END, 0)::BIGINT AS n FROM pg),
walk(run_id, off, l, n, done, depth) AS (
  SELECT run_id, req_offset, lim, n, n < lim, 0 FROM pn WHERE req_offset = 1 AND lim > 0
  UNION ALL
  SELECT w.run_id, w.off + w.l, w.l, pn.n, pn.n < w.l, w.depth + 1
  FROM walk w JOIN pn ON pn.run_id = w.run_id AND pn.req_offset = w.off + w.l
  WHERE NOT w.done AND w.depth < 1000000),
status AS (SELECT run_id, bool_or(done) AS completed, sum(n)::BIGINT AS records FROM walk GROUP BY run_id),
stats AS (SELECT run_id, count(*)::BIGINT AS attempts, count(*) FILTER (WHERE NOT ok)::BIGINT AS failed_attempts,
                 count(DISTINCT req_offset)::BIGINT AS offsets FROM flag GROUP BY run_id),
rc AS (SELECT run_id, TRY_CAST(json_extract_string(body, '$.metadata.resultset.count') AS BIGINT) AS reported_count
       FROM pn WHERE req_offset = 1)
SELECT s.run_id, s.attempts, s.failed_attempts, s.offsets, rc.reported_count,
       CASE WHEN coalesce(st.completed, false) THEN st.records ELSE 0 END::BIGINT AS delivered,
       coalesce(st.completed, false) AS completed
FROM stats s LEFT JOIN status st USING (run_id) LEFT JOIN rc USING (run_id)
"""
