"""Fetching a dataset's date range from the paged REST API, in parallel.

The fetch runs in rounds, each a Spark stage over a small DataFrame of requests:

1. the first round asks for the first page (offset 1) of every run;
2. later rounds ask for the pages that the reported count promises, and go on
   while pages come back full, so a low or missing count still reaches the end.

A task holds one response at a time.

Every attempt becomes one row of the fetch log (the ``api_pages`` schema,
with the response body), so landing, auditing and ingestion work on what
was actually received.  Each request gets up to ``max_attempts`` tries with
exponential backoff between ``backoff_min_s`` and ``backoff_max_s``.  The
transport is a picklable callable, so tests and replays can swap HTTP out.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
import zlib
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pluvio.schemas import API_PAGES
from pluvio.session import checkpoint_root, share_package_with_workers
from pluvio.sources.pages import page_metadata

RUN_SPEC = "run_id long, dataset_id string, start_date string, end_date string, req_limit int"
#: Pages that one request follows a run of unknown length.
FOLLOWED = 16
RUN_COLUMNS = ["run_id", "dataset_id", "start_date", "end_date", "req_limit"]


@dataclass(frozen=True)
class HttpTransport:
    """GET ``base_url`` with the paging parameters; the token comes from an environment variable."""

    base_url: str
    token_env: str = "API_TOKEN"
    timeout_s: float = 30.0

    def __call__(self, run: dict, offset: int, attempt: int) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode(
            {"datasetid": run["dataset_id"], "startdate": run["start_date"], "enddate": run["end_date"],
             "limit": run["req_limit"], "offset": offset}
        )
        req = urllib.request.Request(f"{self.base_url}?{query}", headers={"token": os.environ.get(self.token_env, "")})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace") if err.fp else None
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


@dataclass(frozen=True)
class RetryPolicy:
    max_attempts: int = 5
    backoff_min_s: float = 1.0
    backoff_max_s: float = 10.0

    def delay(self, attempt: int) -> float:
        return min(self.backoff_max_s, self.backoff_min_s * 2 ** (attempt - 1))


def _fetch_id(run_id: int, offset: int, attempt: int) -> int:
    return zlib.crc32(f"{run_id}:{offset}:{attempt}".encode()) | (int(run_id) & 0x7FFF_FFFF) << 32


def _is_full(body: str | None, limit: int) -> bool:
    try:
        doc = json.loads(body) if body else None
    except ValueError:
        return False
    results = doc.get("results") if isinstance(doc, dict) else None
    return isinstance(results, list) and len(results) >= limit


def _get_with_retries(transport, policy: RetryPolicy, run: dict, offset: int, sleep) -> list[tuple]:
    rows = []
    for attempt in range(1, policy.max_attempts + 1):
        status, body = transport(run, offset, attempt)
        fetched = datetime.now(timezone.utc)
        rows.append((_fetch_id(run["run_id"], offset, attempt), run["run_id"], run["dataset_id"], run["start_date"],
                     run["end_date"], offset, run["req_limit"], attempt, status, fetched, body))
        ok = status == 200 and body is not None
        if ok:
            try:
                ok = isinstance(json.loads(body), dict)
            except ValueError:
                ok = False
        if ok:
            return rows
        if attempt < policy.max_attempts:
            sleep(policy.delay(attempt))
    return rows


def _fetcher(transport, policy: RetryPolicy, sleep):
    columns = [f.name for f in API_PAGES.fields]

    def fetch(batches):
        for pdf in batches:
            for req in pdf.to_dict("records"):
                for page in range(int(req["pages"])):
                    offset = int(req["req_offset"]) + page * int(req["req_limit"])
                    rows = _get_with_retries(transport, policy, req, offset, sleep)
                    yield pd.DataFrame(rows, columns=columns)
                    if not _is_full(rows[-1][10], req["req_limit"]):
                        break

    return fetch


def next_requests(log: DataFrame) -> DataFrame:
    """The pages to ask for after a round of requests: run columns, ``req_offset`` and ``pages``.

    A run goes on while every page of the round came back full.  The next round
    holds the pages that its reported count still promises, each a request.
    Without such a promise a request follows the run for up to ``FOLLOWED`` pages,
    as long as they are full, and the round holds a quarter as many pages as the
    run has so far, at least one such request.  So a run of unknown length takes few rounds, a
    long one is spread over more and more tasks, and few requests lie behind its end.
    """
    asked = log.groupBy(*RUN_COLUMNS).agg(
        F.max("req_offset").alias("last"), F.count_distinct("req_offset").alias("asked")
    )
    full = page_metadata(log).where("n_records >= req_limit AND req_limit > 0").groupBy("run_id").agg(
        F.count("*").alias("full"), F.max("reported_count").alias("count")
    )
    going_on = asked.join(full, "run_id").where("full = asked").withColumn("got", F.expr("(last - 1) div req_limit + 1"))
    promised = going_on.withColumn("promised", F.expr("coalesce(count, 0) div req_limit + 1 - got"))
    sized = promised.withColumn("pages", F.when(F.col("promised") > 0, 1).otherwise(FOLLOWED)).withColumn(
        "more", F.greatest("promised", F.expr(f"greatest(1, got div {4 * FOLLOWED})"))
    )
    offsets = F.expr("explode(transform(sequence(1, more), k -> cast(last + ((k - 1) * pages + 1) * req_limit as long)))")
    return sized.select(*RUN_COLUMNS, offsets.alias("req_offset"), "pages")


def fetch_pages(runs: DataFrame, transport, policy: RetryPolicy | None = None, sleep=time.sleep,
                tasks: int | None = None) -> DataFrame:
    """The fetch log of every run in ``runs`` (``RUN_SPEC`` columns), fetched on executors.

    Each round's log is checkpointed: planning the next round or reading the
    result sends no request again.
    """
    policy = policy or RetryPolicy()
    spark = runs.sparkSession
    share_package_with_workers(spark)
    checkpoint_root(spark)
    tasks = tasks or spark.sparkContext.defaultParallelism
    requests = runs.select(*RUN_COLUMNS, F.lit(1).cast("long").alias("req_offset"), F.lit(1).alias("pages"))
    logs = []
    while not logs or not requests.isEmpty():
        log = requests.repartition(tasks).mapInPandas(_fetcher(transport, policy, sleep), API_PAGES)
        logs.append(log.checkpoint(eager=True))
        requests = next_requests(logs[-1]).checkpoint(eager=True)
    return reduce(DataFrame.unionByName, logs)


# -- Python data source: spark.read.format("pluvio_api") ------------------------


def _api_schema_ddl() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in API_PAGES.fields)


def register_api_source(spark) -> None:
    """Register ``pluvio_api`` with the session, making the package importable in workers first."""
    share_package_with_workers(spark)
    spark.dataSource.register(PagedApiDataSource)


class _OffsetsPartition(InputPartition):
    def __init__(self, offsets: list[int], follow_last: bool, rows: list[tuple] | None = None):
        super().__init__(offsets)
        self.offsets, self.follow_last, self.rows = offsets, follow_last, rows or []


class PagedApiDataSource(DataSource):
    """Reads one dataset and date range from the paged API as a fetch log.

    Options: ``base_url``, ``dataset_id``, ``start_date``, ``end_date``, ``limit`` (1000),
    ``run_id``, ``token_env`` (``API_TOKEN``), ``timeout_s`` (30), ``max_attempts`` (5),
    ``backoff_min_s`` (1), ``backoff_max_s`` (10), ``pages_per_partition`` (16).

    Planning fetches the first page once (its log rows are carried to the
    output, not fetched again) and splits the planned offsets into
    partitions fetched on executors; the last partition keeps paging while
    pages come back full.
    """

    @classmethod
    def name(cls) -> str:
        return "pluvio_api"

    def schema(self) -> str:
        return _api_schema_ddl()

    def transport(self):
        o = self.options
        return HttpTransport(o["base_url"], o.get("token_env", "API_TOKEN"), float(o.get("timeout_s", 30)))

    def reader(self, schema):
        return _PagedApiReader(self.options, self.transport())


class _PagedApiReader(DataSourceReader):
    def __init__(self, options, transport):
        self.transport = transport
        limit = int(options.get("limit", 1000))
        self.run = {
            "run_id": int(options.get("run_id", zlib.crc32(
                f"{options['dataset_id']}|{options['start_date']}|{options['end_date']}".encode()))),
            "dataset_id": options["dataset_id"],
            "start_date": options["start_date"],
            "end_date": options["end_date"],
            "req_limit": limit,
        }
        self.policy = RetryPolicy(int(options.get("max_attempts", 5)), float(options.get("backoff_min_s", 1)),
                                  float(options.get("backoff_max_s", 10)))
        self.per_partition = int(options.get("pages_per_partition", 16))

    def partitions(self):
        limit = self.run["req_limit"]
        first = _get_with_retries(self.transport, self.policy, self.run, 1, time.sleep)
        status, body = first[-1][8], first[-1][10]
        if status != 200 or not _is_full(body, limit):
            return [_OffsetsPartition([], False, first)]
        try:
            doc = json.loads(body)
            count = int(((doc.get("metadata") or {}).get("resultset") or {}).get("count") or 0)
        except (ValueError, TypeError, AttributeError):
            count = 0
        pages = 1 if count <= 0 else (count // limit + 1 if count % limit == 0 else -(-count // limit))
        later = [1 + k * limit for k in range(1, max(pages, 2))]
        chunks = [later[i:i + self.per_partition] for i in range(0, len(later), self.per_partition)]
        parts = [_OffsetsPartition(chunk, i == len(chunks) - 1) for i, chunk in enumerate(chunks)]
        parts[0].rows = first
        return parts

    def read(self, partition):
        yield from partition.rows
        limit = self.run["req_limit"]
        for i, offset in enumerate(partition.offsets):
            last = partition.follow_last and i == len(partition.offsets) - 1
            while True:
                rows = _get_with_retries(self.transport, self.policy, self.run, offset, time.sleep)
                yield from rows
                if not (last and rows[-1][8] == 200 and _is_full(rows[-1][10], limit)):
                    break
                offset += limit
