"""Storms and peak rainfall against a plain walk over each station, on made-up readings with repeats and ties."""

import random

import pytest

from pluvio.operators import rainfall
from pluvio.schemas import LIVE_READINGS, MISSING_SENTINEL

from helpers import as_rows

QUARTER, DAY = 15 * 60_000, 86_400_000


@pytest.fixture(scope="module")
def readings():
    rng, rows = random.Random(8), []
    for station in ("A", "a", "", None, "B"):
        for _ in range(150):
            # Clustered around midnights, also before 1970, with few distinct times and values.
            t = rng.choice([-DAY, 0, DAY, 5 * DAY]) + rng.randint(-90, 90) * QUARTER + rng.choice([0, 0, 1])
            value = rng.choice([0, 0, 1, 2, 7, -1, MISSING_SENTINEL, None])
            rows.append((station, rng.choice(["PR15", "PR15", "PR15", "PRGAGE", None]), value, rng.choice([t, t, None]), [], rng.choice([1, 2, None])))
    return rows + rows[::7]


def latest(rows):
    """``{station: {time: value}}`` of the readings that count."""
    best = {}
    for station, kind, value, t, _, loaded in rows:
        if kind == "PR15" and None not in (station, value, t) and 0 <= value != MISSING_SENTINEL:
            key = (loaded is not None, loaded or 0, value)
            best[station, t] = max(best.get((station, t), key), key)
    out = {}
    for (station, t), key in sorted(best.items()):
        out.setdefault(station, {})[t] = key[2]
    return out


def test_storms_match_a_walk(spark, readings):
    expected = []
    for station, values in latest(readings).items():
        storms = []
        for t, value in values.items():
            if value > 0:
                if not storms or t - storms[-1][-1][0] >= 6 * 3_600_000:
                    storms.append([])
                storms[-1].append((t, value))
        for storm in storms:
            peak = max(v for _, v in storm)
            expected.append((station, storm[0][0], storm[-1][0], len(storm), sum(v for _, v in storm), peak,
                             next(t for t, v in storm if v == peak)))
    found = rainfall.storm_events(spark.createDataFrame(readings, LIVE_READINGS).repartition(5))
    assert len(expected) > 20 and as_rows(found.collect()) == as_rows(expected)


def test_peaks_match_all_windows(spark, readings):
    expected = []
    for station, values in latest(readings).items():
        for d in rainfall.DURATIONS:
            totals = {t: sum(v for s, v in values.items() if t - d * 60_000 < s <= t) for t in values}
            best = max(totals.values())
            expected.append((station, d, best, min(t for t, total in totals.items() if total == best)))
    found = rainfall.peak_rainfall(spark.createDataFrame(readings, LIVE_READINGS).repartition(5))
    assert as_rows(found.collect()) == as_rows(expected)


def test_no_task_sorts_a_whole_station(spark, readings):
    plan = rainfall.peak_rainfall(spark.createDataFrame(readings, LIVE_READINGS))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(station_id#" in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("stretch#" in line for line in windows)


def test_gaps_are_filled_from_the_hour(spark):
    # Made-up hours, also before 1970; a reading sent again replaces the earlier one.
    rng, rows = random.Random(3), []
    for _ in range(200):
        kind = rng.choice(["PR15", "PR15", "PRGAGE"])
        t = rng.randint(-30, 30) * QUARTER + rng.choice([0, 0, 0, 0, 1])
        value = rng.choice([0, 3, 5, 9, 40, -1, MISSING_SENTINEL, None])
        rows.append((rng.choice(["A", "a", None]), kind, value, rng.choice([t] * 9 + [None]), [], rng.choice([1, 2, None])))
    fine = latest(rows)
    gauges = latest([(s, "PR15" if k == "PRGAGE" else None, *rest) for s, k, *rest in rows])
    expected = []
    for station in ("A", "a"):
        hours = {t // (4 * QUARTER) for t in fine[station] if t % QUARTER == 0}
        hours |= {t // (4 * QUARTER) for t in gauges[station] if t % (4 * QUARTER) == 0}
        for hour in (h * 4 * QUARTER for h in hours):
            quarters = [fine[station].get(hour + i * QUARTER) for i in range(4)]
            known = [v for v in quarters if v is not None]
            gauge = gauges[station].get(hour, -1)
            for i, value in enumerate(quarters):
                rain, origin = (value, "measured") if value is not None else (None, "unknown")
                if value is None and gauge >= sum(known):
                    rain, origin = (gauge - sum(known)) / (4 - len(known)), "filled"
                expected.append((station, hour + i * QUARTER, rain if rain is None else float(rain), origin))
    found = rainfall.fill_missing_rain(spark.createDataFrame(rows, LIVE_READINGS).repartition(4))
    assert {r[3] for r in expected} == {"measured", "filled", "unknown"} and as_rows(found.collect()) == as_rows(expected)
