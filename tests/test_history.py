"""Reading histories against a plain walk, built at once and load by load."""

import random

import pytest

from pluvio.plans import maintenance
from pluvio.plans.history import update_history
from pluvio.schemas import LIVE_READINGS, MISSING_SENTINEL
from pluvio.session import new_run_dir
from pluvio.sources.lake import Lake

from helpers import as_rows


@pytest.fixture(scope="module")
def readings():
    """Made-up deliveries with repeats, nulls, corrections and values that come back."""
    rng = random.Random(11)
    rows = [
        (rng.choice(["A", "a", "", None]), rng.choice(["PR15", "PR15", None]), rng.choice([1, 2, 2, MISSING_SENTINEL, None]),
         rng.choice([-1, 0, 900_000, None]), [], rng.choice([1, 2, 3, 4, 5, 6, None]))
        for _ in range(400)
    ]
    return rows + rows[::9]


def walked(rows):
    values = {}
    for station, kind, value, t, _, load in rows:
        if None not in (station, kind, value, t, load):
            values.setdefault((station, kind, t), {}).setdefault(load, []).append(value)
    out = []
    for reading, loads in values.items():
        changes = []
        for load, found in sorted(loads.items()):
            value = max((v for v in found if v != MISSING_SENTINEL), default=MISSING_SENTINEL)
            if not changes or changes[-1][0] != value:
                changes.append((value, load))
        ends = [load for _, load in changes[1:]] + [None]
        out += [(*reading, value, start, end) for (value, start), end in zip(changes, ends)]
    return as_rows(out)


@pytest.mark.parametrize("steps", [[6], [1, 2, 3, 4, 5, 6], [0, 3, 3, 6]])
def test_any_steps_give_the_same_history(spark, readings, steps):
    lake = Lake(spark, new_run_dir(spark, "history-test"))
    for step in steps:
        rows = [r for r in readings if r[5] is None or r[5] <= step]
        update_history(lake, spark.createDataFrame(rows, LIVE_READINGS))
        assert as_rows(lake.read("reading_history").collect()) == walked(rows)


def test_updates_go_on_after_compaction(spark, readings):
    lake = Lake(spark, new_run_dir(spark, "history-test"))
    for step in (2, 4, 6):
        rows = [r for r in readings if r[5] is None or r[5] <= step]
        update_history(lake, spark.createDataFrame(rows, LIVE_READINGS).repartition(3))
        assert maintenance.compact_table(lake, "reading_history") > 0
        assert as_rows(lake.read("reading_history").collect()) == walked(rows)


def test_ended_versions_are_not_written_again(spark, readings):
    lake = Lake(spark, new_run_dir(spark, "history-test"))
    table = spark.createDataFrame(readings, LIVE_READINGS)
    update_history(lake, table.where("ingestion_ts < 4"))
    ended = [path for path in lake.paths("reading_history") if path.endswith("valid=false")]
    update_history(lake, table)
    assert ended and set(ended) < set(lake.paths("reading_history"))
