"""A gradient-boosted occupancy forecaster trained on the weather-integrated history.

Examples pair a key's state at an anchor night (rounded trailing means of
capacity, occupancy, rate and mean temperature over the eight dates ending at
the anchor) with its reported occupancy ``h`` nights later, for h = 1..horizon.
Pairs come from an equi-join of each (key, night) with the same key's night
h days later, so no pairs are enumerated beyond the horizon.  The model learns
how far the target lies from the trailing mean of occupancy.  It is checked on
the latest anchors against that mean as a baseline; training sees no night of
the held-out span, neither as an anchor nor as a target; the held-out residual quantiles give the 80%
band of the scored forecasts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheltercast.plans.forecast import anchor_date
from sheltercast.schemas import MISSING_TEMPERATURE

MODEL_NAME = "sheltercast-gbt"
NUMERIC_FEATURES = (
    "avg_capacity_actual_l7d",
    "avg_occupied_l7d",
    "avg_occupancy_rate_l7d",
    "avg_temp_l7d",
    "horizon_day",
    "temp_missing",
)
#: All that training and scoring read of the history.
HISTORY_COLUMNS = ("pkey", "occupancy_date", "occupied", "capacity_actual", "occupancy_rate", "temp_avg", "capacity_type_id", "sector_id")
CATEGORICAL_FEATURES = ("target_dow", "target_month", "capacity_type_id", "sector_id")


def daily_key_state(history: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Per (pkey, night): reported occupancy and rounded trailing means ending that night.

    Rows of one night are first reduced to their largest values, so repeated
    rows of a night count once; the trailing frame covers the nights in
    [night - lookback, night].
    """
    daily = (
        history.where(F.col("pkey").isNotNull())
        .groupBy("pkey", "occupancy_date")
        .agg(
            F.max("occupied").cast("double").alias("occupied"),
            F.max("capacity_actual").cast("double").alias("capacity_actual"),
            F.max("occupancy_rate").alias("occupancy_rate"),
            F.max(F.when(F.col("temp_avg") != MISSING_TEMPERATURE, F.col("temp_avg"))).alias("temp_avg"),
            F.max("capacity_type_id").alias("capacity_type_id"),
            F.max("sector_id").alias("sector_id"),
        )
        .withColumn("__day", F.datediff("occupancy_date", F.lit(dt.date(1970, 1, 1))))
    )
    w = Window.partitionBy("pkey").orderBy("__day").rangeBetween(-lookback_days, 0)
    return daily.select(
        "pkey",
        "occupancy_date",
        "occupied",
        "capacity_type_id",
        "sector_id",
        F.round(F.avg("capacity_actual").over(w), 0).alias("avg_capacity_actual_l7d"),
        F.round(F.avg("occupied").over(w), 0).alias("avg_occupied_l7d"),
        F.round(F.avg("occupancy_rate").over(w), 0).alias("avg_occupancy_rate_l7d"),
        F.avg("temp_avg").over(w).alias("avg_temp_l7d"),
    )


def _target_parts(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumns(
        {
            "target_dow": F.dayofweek(date_col).cast("double"),
            "target_month": F.month(date_col).cast("double"),
        }
    )


def training_pairs(history: DataFrame, horizon: int = 5) -> DataFrame:
    """(anchor state, horizon_day, target occupancy) for every key, anchor and reported target."""
    state = daily_key_state(history)
    anchors = state.withColumn("horizon_day", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "target_date", F.date_add("occupancy_date", F.col("horizon_day"))
    )
    targets = state.select(
        "pkey",
        F.col("occupancy_date").alias("target_date"),
        F.col("occupied").alias("label"),
    ).where(F.col("label").isNotNull())
    pairs = anchors.drop("occupied").join(targets, ["pkey", "target_date"], "inner")
    return _target_parts(pairs, "target_date").withColumn("horizon_day", F.col("horizon_day").cast("double"))


def _pipeline(seed: int, max_iter: int, max_depth: int) -> Pipeline:
    encoder = OneHotEncoder(
        inputCols=[f"__{c}" for c in CATEGORICAL_FEATURES],
        outputCols=[f"__{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=list(NUMERIC_FEATURES) + [f"__{c}_vec" for c in CATEGORICAL_FEATURES],
        outputCol="features",
        handleInvalid="keep",
    )
    gbt = GBTRegressor(
        featuresCol="features", labelCol="change", predictionCol="predicted_change", lossType="absolute", maxIter=max_iter, maxDepth=max_depth, seed=seed
    )
    return Pipeline(stages=[encoder, assembler, gbt])


def _prepare(df: DataFrame) -> DataFrame:
    """Numeric features as doubles with nulls as 0 (temperature gets a missing flag)."""
    out = df.withColumn("temp_missing", F.col("avg_temp_l7d").isNull().cast("double"))
    out = out.withColumns(
        {f"__{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in CATEGORICAL_FEATURES}
    )
    return out.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES}
    )


def predict(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """``prepared`` rows with their predicted occupancy in ``prediction``."""
    return model.transform(prepared).withColumn("prediction", F.col("avg_occupied_l7d") + F.col("predicted_change"))


def train_forecaster(
    history: DataFrame,
    holdout_days: int = 28,
    horizon: int = 5,
    seed: int = 7,
    max_iter: int = 20,
    max_depth: int = 4,
    store: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
):
    """Fit on pairs that end before the held-out span; return (model, held-out report DataFrame).

    ``store`` may persist the pairs, which fitting and the report read several times.
    """
    pairs = store(_prepare(training_pairs(history, horizon).where(F.col("avg_occupied_l7d").isNotNull())))
    cutoff = F.date_sub(history.agg(F.max("occupancy_date")).scalar(), holdout_days + horizon)
    train = pairs.where(F.col("target_date") < cutoff).withColumn("change", F.col("label") - F.col("avg_occupied_l7d"))
    test = pairs.where(F.col("occupancy_date") >= cutoff)
    model = _pipeline(seed, max_iter, max_depth).fit(train)
    scored = predict(model, test).withColumn("__res", F.col("label") - F.col("prediction"))
    report = scored.agg(
        F.lit(MODEL_NAME).alias("model_name"),
        F.count(F.lit(1)).alias("test_pairs"),
        F.avg(F.abs("__res")).alias("mae"),
        F.avg(F.abs(F.col("label") - F.col("avg_occupied_l7d"))).alias("baseline_mae"),
        F.percentile_approx("__res", 0.1).alias("residual_q10"),
        F.percentile_approx("__res", 0.9).alias("residual_q90"),
        train.agg(F.count(F.lit(1))).scalar().alias("train_pairs"),
    )
    return model, report


def score_features(
    model: PipelineModel,
    features: DataFrame,
    history: DataFrame,
    forecast_day: dt.date,
    run_time: dt.datetime,
    residual_q10: float,
    residual_q90: float,
) -> DataFrame:
    """Forecast rows in the prediction log's layout for every forecast feature row."""
    anchor = anchor_date(history, forecast_day)
    temps = (
        daily_key_state(history)
        .withColumn("__last", F.max("occupancy_date").over(Window.partitionBy("pkey")))
        .where(F.col("occupancy_date") == F.col("__last"))
        .select("pkey", "avg_temp_l7d")
    )
    rows = (
        features.join(temps, ["pkey"], "left")
        .withColumn("horizon_day", F.datediff("occupancy_date", anchor).cast("double"))
        .transform(lambda d: _target_parts(d, "occupancy_date"))
        .transform(_prepare)
    )
    scored = predict(model, rows)
    stamp = run_time.strftime("%Y-%m-%d %I:%M %p")
    return scored.select(
        "pkey",
        "occupancy_date",
        F.lit(stamp).alias("pred_time"),
        F.col("prediction").alias("pred_occupied"),
        (F.col("prediction") + F.lit(residual_q10)).alias("pred_lower_80"),
        (F.col("prediction") + F.lit(residual_q90)).alias("pred_upper_80"),
        F.lit(MODEL_NAME).alias("model_name"),
        F.col("horizon_day").cast("long").alias("horizon_day"),
    )


def add_run(rows: DataFrame, log: str, run_time: dt.datetime) -> DataFrame:
    """Write one run's forecasts to the folder ``log`` and return the log.

    Every write has a folder of its own and no file is replaced; of several writes for one
    run time the log has the newest.
    """
    written = dt.datetime.now(dt.timezone.utc).strftime("at-%Y%m%dT%H%M%S.%f")
    rows.write.parquet(f"{log}/run={run_time:at-%Y%m%dT%H%M%S}/written={written}")
    every = rows.sparkSession.read.parquet(log)
    newest = every.groupBy("run").agg(F.max("written").alias("written"))
    return every.join(newest, ["run", "written"], "left_semi").select(*rows.columns)
