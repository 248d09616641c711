"""Models over the raw readings, trained and evaluated on Spark MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.learning.features import reading_features
from pluvio.operators.common import is_missing
from pluvio.schemas import DAY_MS, HOUR_MS
from pluvio.session import new_run_dir


def missing_classifier(raw: DataFrame, test_fraction: float = 0.2, seed: int = 7):
    """Logistic regression predicting the missing sentinel; returns (model, predictions).

    Every reading is scored; ``split`` marks the rows held out from training
    (``test``), on which :func:`held_out_auc` evaluates the model.

    Features: whether the series' previous reading was missing, the station's
    missing share and volume on earlier days, reading type, hour of day,
    weekday, number of flags and hashed flag tokens.  The
    split is by row hash with a fixed seed, so the held-out rows are
    reproducible; station history never looks at the reading's own day.
    """
    folder = new_run_dir(raw.sparkSession, "missing-classifier")
    # Every stage of the pipeline passes over the features, so they are worked out once and stored.
    reading_features(raw).write.parquet(f"{folder}/features")
    data = raw.sparkSession.read.parquet(f"{folder}/features").withColumn("n_flags", F.size("attributes").cast("double"))
    # Deterministic split by a hash of the reading, so recomputation never moves a row.
    bucket = F.pmod(F.xxhash64("station_id", "raw_datatype", "event_time_ms", F.lit(seed)), F.lit(1000))
    data = data.withColumn("split", F.when(bucket < F.lit(int(test_fraction * 1000)), "test").otherwise("train"))
    train = data.where(F.col("split") == "train")
    stages = [
        StringIndexer(inputCol="datatype", outputCol="dt_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["dt_idx", "hour"], outputCols=["dt_vec", "hour_vec"], handleInvalid="keep"),
        HashingTF(inputCol="attributes", outputCol="flag_vec", numFeatures=64),
        VectorAssembler(
            inputCols=["prev_missing", "hist_share", "hist_n", "n_flags", "weekday", "dt_vec", "hour_vec", "flag_vec"],
            outputCol="raw_features",
        ),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, labelCol="label", featuresCol="features"),
    ]
    fitted = Pipeline(stages=stages).fit(train)
    # Keep the trained model in shared storage and score with the reloaded copy:
    # it carries no training summary, which holds the session and cannot be
    # shipped to executors once the session has used observations.
    fitted.write().save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    scored = model.transform(data)
    out = scored.select(
        "station_id",
        "datatype",
        "event_time_ms",
        F.col("label").cast("int").alias("is_missing"),
        vector_to_array(F.col("probability"))[1].alias("probability_missing"),
        F.col("prediction").cast("int").alias("predicted_missing"),
        "split",
    )
    return model, out


def held_out_auc(predictions: DataFrame) -> float:
    """Area under the ROC curve on the test split (``is_missing`` vs ``probability_missing``)."""
    scored = predictions.where(F.col("split") == "test").select(
        F.col("is_missing").cast("double").alias("label"), F.col("probability_missing").alias("score")
    )
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score").evaluate(scored)


def station_profiles(raw: DataFrame) -> DataFrame:
    """Per station: missing share in each hour of day (24 values) and per reading type."""
    rows = raw.where(F.col("station_id").isNotNull() & F.col("event_time_ms").isNotNull())
    hour = F.pmod(F.floor(F.col("event_time_ms") / F.lit(HOUR_MS)), F.lit(24)).cast("int")
    by_hour = rows.withColumn("h", hour).groupBy("station_id").pivot("h", list(range(24))).agg(
        F.avg(is_missing().cast("double"))
    )
    types = ["PR15", "PRACC", "PRGAGE"]
    by_type = (
        rows.withColumn("t", F.when(F.col("datatype").isin(types), F.col("datatype")).otherwise(F.lit("other")))
        .groupBy("station_id").pivot("t", types + ["other"]).agg(F.avg(is_missing().cast("double")))
    )
    overall = rows.groupBy("station_id").agg(
        F.avg(is_missing().cast("double")).alias("share"), F.count(F.lit(1)).alias("readings")
    )
    prof = overall.join(by_hour, "station_id").join(by_type, "station_id")
    cols = [str(h) for h in range(24)] + types + ["other"]
    # Hours or types a station never reports take its overall share.
    return prof.select(
        "station_id", "share", "readings",
        *[F.coalesce(F.col(f"`{c}`"), F.col("share")).alias(f"f_{c}") for c in cols],
    )


def station_clusters(raw: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means over station missing-data profiles; one row per station with its cluster."""
    prof = station_profiles(raw)
    feats = [c for c in prof.columns if c.startswith("f_")]
    vec = VectorAssembler(inputCols=feats, outputCol="features").transform(prof)
    n = vec.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=40, featuresCol="features").fit(vec)
    out = model.transform(vec)
    centers = model.clusterCenters()
    center_share = {i: float(sum(c) / len(c)) for i, c in enumerate(centers)}
    spark = raw.sparkSession
    cshare = spark.createDataFrame(list(center_share.items()), "cluster int, cluster_mean_share double")
    return out.select("station_id", F.col("prediction").alias("cluster"), "share", "readings").join(
        cshare, "cluster"
    ).select("station_id", "cluster", "readings", F.col("share").alias("missing_share"), "cluster_mean_share")


def daily_shares(raw: DataFrame) -> DataFrame:
    rows = raw.where(F.col("station_id").isNotNull() & F.col("event_time_ms").isNotNull())
    return rows.groupBy("station_id", F.floor(F.col("event_time_ms") / F.lit(DAY_MS)).alias("day")).agg(
        F.avg(is_missing().cast("double")).alias("share"), F.count(F.lit(1)).alias("n")
    )


def _smoothed(daily: DataFrame, alpha: float) -> DataFrame:
    """Exponentially weighted mean of each station's daily shares, weighted by recency.

    The weight of day d is (1 - alpha) ** (last - d); the sums are plain
    aggregations after a join with each station's last day.
    """
    last = daily.groupBy("station_id").agg(F.max("day").alias("last"), F.count(F.lit(1)).alias("days"))
    w = F.pow(F.lit(1 - alpha), F.col("last") - F.col("day"))
    return daily.join(last, "station_id").groupBy("station_id", "last", "days").agg(
        (F.sum(w * F.col("share")) / F.sum(w)).alias("forecast")
    )


def next_day_forecast(raw: DataFrame, alpha: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """Forecast each station's missing share for the day after its last reading day.

    Returns (forecasts, backtest): the backtest holds out each station's last
    day, forecasts it from the earlier days, and reports the mean absolute
    error next to the naive last-value forecast.
    """
    daily = daily_shares(raw)
    sm = _smoothed(daily, alpha)
    forecasts = sm.select(
        "station_id",
        F.date_from_unix_date((F.col("last") + 1).cast("int")).alias("forecast_day"),
        F.col("forecast").alias("forecast_share"),
        F.col("days").alias("days_used"),
    )
    order = Window.partitionBy("station_id").orderBy(F.col("day").desc())
    ranked = daily.withColumn("r", F.row_number().over(order))
    held = ranked.where("r = 1").select("station_id", F.col("share").alias("actual"))
    history = ranked.where("r > 1").drop("r")
    naive = ranked.where("r = 2").select("station_id", F.col("share").alias("naive"))
    back = _smoothed(history, alpha).join(held, "station_id").join(naive, "station_id")
    backtest = back.agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae_smoothed"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("mae_last_value"),
    )
    return forecasts, backtest
