"""The forecaster: held-out accuracy against the trailing-mean baseline, and the scored log layout."""

import datetime as dt

from pyspark.sql import functions as F

from sheltercast import jobs
from sheltercast.plans import predictions as pred
from sheltercast.plans.build import LayeredBuild
from sheltercast.plans.forecaster import score_features, train_forecaster, training_pairs
from sheltercast.schemas import PREDICTION_SCHEMA

AS_OF = "2023-11-15 12:00:00"


def test_training_pairs_match_brute_force(spark, data_dir):
    b = LayeredBuild(spark, f"{data_dir}/sf0.001", as_of=AS_OF)
    history = b.integrated()
    pairs = training_pairs(history, horizon=5)
    nights = {
        (r.pkey, r.occupancy_date): r.occ
        for r in history.where("pkey IS NOT NULL")
        .groupBy("pkey", "occupancy_date")
        .agg(F.max("occupied").alias("occ"))
        .collect()
    }
    expected = {
        (k, d, h)
        for (k, d) in nights
        for h in range(1, 6)
        if nights.get((k, d + dt.timedelta(days=h))) is not None
    }
    got = {(r.pkey, r.occupancy_date, int(r.horizon_day)) for r in pairs.collect()}
    assert got == expected


def test_forecaster_holds_out_and_scores_every_feature_row(spark, data_dir):
    b = LayeredBuild(spark, f"{data_dir}/odd", as_of=AS_OF)
    history = b.integrated()
    model, report = train_forecaster(history, max_iter=10)
    r = report.first()
    assert r.test_pairs > 0 and r.train_pairs > r.test_pairs
    assert r.mae <= 1.02 * r.baseline_mae
    assert r.residual_q10 <= 0 <= r.residual_q90
    features = b.forecast_features()
    rows = score_features(
        model, features, history, b.forecast_day, b.instant, r.residual_q10, r.residual_q90
    )
    assert rows.columns == PREDICTION_SCHEMA.fieldNames()
    assert rows.count() == features.count()
    assert rows.where("pred_occupied IS NULL OR horizon_day NOT BETWEEN 1 AND 5").count() == 0
    ranked = pred.rank_predictions(rows)
    assert ranked.where("pred_rank = 1").count() == rows.distinct().count()


def test_scoring_uses_the_trained_model_and_replaces_its_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    with jobs.shared_build(spark, folder, as_of=AS_OF) as b:
        trained = jobs.train_occupancy_forecaster(spark, folder).first()
        first = jobs.score_forecast_features(spark, folder)
        rows = sorted(first.collect())
        again = jobs.score_forecast_features(spark, folder)
        assert sorted(again.collect()) == rows
        assert len(rows) == b.forecast_features().count()
        assert b.warehouse.table("models", "occupancy_forecaster").first() == trained
