"""Learning jobs: held-out quality and an exact check of the forecast arithmetic."""

import os


from pluvio.learning.models import held_out_auc, missing_classifier, next_day_forecast, station_clusters
from pluvio.sources.tables import read_table


def test_classifier_beats_chance(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "precip_raw")
    _, predictions = missing_classifier(raw)
    assert held_out_auc(predictions) > 0.55
    assert predictions.count() > 0


def test_clusters_cover_every_station(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "precip_raw")
    out = station_clusters(raw, k=3)
    stations = raw.where("station_id IS NOT NULL AND event_time_ms IS NOT NULL").select("station_id").distinct().count()
    assert out.count() == stations
    assert out.select("cluster").distinct().count() <= 3


def test_forecast_is_the_weighted_mean(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "precip_raw")
    forecasts, _ = next_day_forecast(raw, alpha=0.3)
    pdf = raw.where("station_id IS NOT NULL AND event_time_ms IS NOT NULL").select(
        "station_id", "event_time_ms", "value").toPandas()
    pdf["day"] = pdf.event_time_ms // 86_400_000
    pdf["miss"] = (pdf.value == 99999).astype(float)
    exp = {}
    for sid, g in pdf.groupby("station_id"):
        daily = g.groupby("day").miss.mean()
        last = daily.index.max()
        w = 0.7 ** (last - daily.index.to_numpy())
        exp[sid] = float((w * daily.to_numpy()).sum() / w.sum())
    got = {r.station_id: r.forecast_share for r in forecasts.collect()}
    assert set(got) == set(exp)
    assert all(abs(got[s] - exp[s]) < 1e-9 for s in exp)
