"""The parallel paged fetch against an in-memory, made-up API."""

import json
import sys
from dataclasses import dataclass, field

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from pluvio.sources.api import FOLLOWED, RUN_SPEC, PagedApiDataSource, RetryPolicy, fetch_pages, next_requests
from pluvio.sources.pages import land_records, run_walks


@dataclass(frozen=True)
class FakeApi:
    """Serves ``total`` made-up records per run; ``failures`` maps (run, offset) to failing attempts."""

    totals: dict
    with_count: bool = True
    failures: dict = field(default_factory=dict)
    stale_count: int | None = None

    def __call__(self, run, offset, attempt):
        run_id = int(run["run_id"])
        if attempt <= self.failures.get((run_id, offset), 0):
            return (503, None) if attempt % 2 else (None, None)
        total, limit = self.totals[run_id], int(run["req_limit"])
        records = [{"station": f"S{i}", "datatype": "PR15", "date": "2011-01-01", "value": i}
                   for i in range(offset - 1, min(total, offset - 1 + limit))]
        if not records:
            return 200, "{}"
        count = self.stale_count if self.stale_count is not None else total
        meta = {"metadata": {"resultset": {"offset": offset, "count": count, "limit": limit}}} if self.with_count else {}
        return 200, json.dumps({**meta, "results": records})


# Python workers cannot import this test module, so ship its classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def runs_df(spark, totals, limit=1000):
    return spark.createDataFrame(
        [(r, "PRCP_15MIN", "2011-01-01", "2011-01-31", limit) for r in totals], RUN_SPEC
    )


def offsets(log):
    return {(r.run_id, r.req_offset) for r in log.where("http_status = 200").select("run_id", "req_offset").collect()}


NO_WAIT = RetryPolicy(5, 0.0, 0.0)


@pytest.mark.parametrize("with_count", [True, False])
def test_paging_offsets(spark, with_count):
    totals = {1: 0, 2: 999, 3: 1000, 4: 2500}
    log = fetch_pages(runs_df(spark, totals), FakeApi(totals, with_count), NO_WAIT, sleep=lambda s: None)
    assert offsets(log) == {(1, 1), (2, 1), (3, 1), (3, 1001), (4, 1), (4, 1001), (4, 2001)}
    landed = land_records(log.withColumn("req_limit", F.col("req_limit").cast("int")))
    assert {r.run_id: r[1] for r in landed.groupBy("run_id").count().collect()} == {2: 999, 3: 1000, 4: 2500}


def test_stale_count_still_reaches_the_end(spark):
    totals = {7: 2500}
    log = fetch_pages(runs_df(spark, totals), FakeApi(totals, stale_count=10), NO_WAIT, sleep=lambda s: None)
    assert offsets(log) == {(7, 1), (7, 1001), (7, 2001)}


@pytest.mark.parametrize("stale", [None, 150])
def test_long_runs_without_a_right_count(spark, stale):
    totals = {1: 245, 2: 240, 3: 9}
    api = FakeApi(totals, with_count=stale is not None, stale_count=stale)
    log = fetch_pages(runs_df(spark, totals, limit=10), api, NO_WAIT, sleep=lambda s: None)
    assert {r.run_id: r[1] for r in land_records(log).groupBy("run_id").count().collect()} == totals
    asked = [r.req_offset for r in log.where("run_id = 1").collect()]
    assert len(asked) == len(set(asked)) and 25 <= len(asked) <= 25 * 1.25


def test_retries(spark):
    totals = {1: 1500, 2: 1500}
    api = FakeApi(totals, failures={(1, 1001): 4, (2, 1001): 5})
    waits = []
    log = fetch_pages(runs_df(spark, totals), api, RetryPolicy(5, 1.0, 10.0), sleep=waits.append)
    walks = {r.run_id: (r.completed, r.pages) for r in run_walks(log).collect()}
    assert walks == {1: (True, 2), 2: (False, 1)}
    attempts = {(r.run_id, r.req_offset): r[2] for r in log.groupBy("run_id", "req_offset").count().collect()}
    assert attempts[(1, 1001)] == 5 and attempts[(2, 1001)] == 5
    assert RetryPolicy(5, 1.0, 10.0).delay(1) == 1.0 and RetryPolicy(5, 1.0, 10.0).delay(5) == 10.0


class FakeApiSource(PagedApiDataSource):
    """The data source with the made-up API in place of HTTP."""

    @classmethod
    def name(cls):
        return "pluvio_api_test"

    def transport(self):
        return FakeApi({int(self.options["run_id"]): int(self.options["total"])},
                       with_count=self.options.get("with_count", "true") == "true")


@pytest.mark.parametrize("total,with_count,expected", [
    (0, "true", [1]), (999, "true", [1]), (1000, "true", [1, 1001]),
    (2500, "true", [1, 1001, 2001]), (2500, "false", [1, 1001, 2001]),
])
def test_data_source(spark, total, with_count, expected):
    spark.dataSource.register(FakeApiSource)
    log = (spark.read.format("pluvio_api_test")
           .option("run_id", "9").option("total", str(total)).option("with_count", with_count)
           .option("dataset_id", "PRCP_15MIN").option("start_date", "2011-01-01").option("end_date", "2011-01-31")
           .option("pages_per_partition", "1").load())
    assert sorted(r.req_offset for r in log.collect()) == expected
    assert land_records(log).count() == total


def test_a_run_of_unknown_length_takes_few_rounds(spark):
    totals = {1: 160}
    api = FakeApi(totals, with_count=False)
    first = fetch_pages(runs_df(spark, {1: 10}, limit=10), FakeApi({1: 10}, with_count=False), NO_WAIT, sleep=lambda s: None)
    asked = next_requests(first.where("req_offset = 1")).collect()
    assert [(r.req_offset, r.pages) for r in asked] == [(11, FOLLOWED)]
    log = fetch_pages(runs_df(spark, totals, limit=10), api, NO_WAIT, sleep=lambda s: None)
    assert len(offsets(log)) == log.count() == 17
