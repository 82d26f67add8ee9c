"""Tests for model accuracy on held-out data, data leakage and recovery of known synthetic patterns."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barmill import workdays
from barmill.models import (
    large_moves,
    security_types,
    trading_profiles,
    volume_forecast,
)
from barmill.models.unusual_days import compute_anomaly_scores
from barmill.models.volatility import fit_volatility_models
from barmill.operators.risk import filter_valid_changes
from barmill.plans import models as plans
from barmill.plans.reports import daily_report
from barmill.sources.tables import minute_bars
from tests.builders import MONDAY, make_bar, make_dataframe
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_volume_forecast_outperforms_naive_baseline(spark, sample_dir):
    forecasts = plans.volume_forecast(spark, sample_dir).toPandas()
    error = np.linalg.norm(forecasts.predicted - forecasts.actual)
    naive_error = np.linalg.norm(forecasts.naive - forecasts.actual)
    assert error < 0.9 * naive_error


def test_large_move_classifier_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored = plans.large_move_classifier(spark, sample_dir).toPandas()
    positives, negatives = (
        scored.probability[scored.large_move == label].to_numpy()
        for label in (True, False)
    )
    assert (positives[:, None] > negatives).mean() > 0.7
    assert scored.probability.mean() == pytest.approx(scored.large_move.mean(), abs=0.1)


def test_recalibration_tracks_base_rate_drift(spark):
    days = workdays.days_between(MONDAY, MONDAY + timedelta(days=5))
    rows = [(day, float(i % 2), 0.3) for day in days for i in range(500)]
    scored = make_dataframe(
        spark, rows, {"date": "date", "large_move": "double", "probability": "double"}
    )
    probabilities = dict(
        large_moves.recalibrate_for_drift(scored)
        .select("date", "probability")
        .collect()
    )
    assert probabilities[days[0]] == pytest.approx(0.3)
    assert probabilities[days[-1]] == pytest.approx(0.5, abs=0.03)


def test_predictions_are_finite_for_edge_case_data(spark, odd_dir):
    volumes = plans.volume_forecast(spark, odd_dir)
    moves = plans.large_move_classifier(spark, odd_dir)
    valid_volumes = volumes.where(F.abs("predicted") < 100).drop("predicted")
    assert_matches_sql(valid_volumes, plans.FORECAST_DAYS_SQL, odd_dir)
    valid_moves = moves.where(F.col("probability").between(0, 1)).drop("probability")
    assert_matches_sql(valid_moves, plans.LARGE_MOVES_SQL, odd_dir)


@pytest.mark.parametrize("model", [volume_forecast, large_moves])
def test_backtest_has_no_lookahead_bias(spark, odd_dir, tmp_path, model):
    def get_predictions(bars, model_name):
        result = model.backtest(bars, plans.TRAINING_CUTOFF, str(tmp_path / model_name))
        return result.where(F.col("date") <= MONDAY).select(
            "isin", "date", result.columns[-1]
        )

    bars = minute_bars(spark, odd_dir)
    factor = F.when(F.col("trade_date") >= MONDAY, 7).otherwise(1)
    altered = bars.withColumns(
        {c: F.col(c) * factor for c in ("start_price", "traded_volume")}
    )
    assert_same_rows(
        get_predictions(altered, "altered"), get_predictions(bars, "plain")
    )


@pytest.mark.parametrize("model", [volume_forecast, large_moves])
def test_backtest_scores_all_rows_with_empty_training_set(
    spark, odd_dir, tmp_path, model
):
    result = model.backtest(
        minute_bars(spark, odd_dir), date(2020, 1, 1), str(tmp_path / "model")
    )
    assert result.dropna().count() == result.count() > 0


def test_clusters_are_compact_converged_and_deterministic(spark, large_dir):
    profiles = trading_profiles.build_hourly_profiles(minute_bars(spark, large_dir))
    result = trading_profiles.cluster_profiles(profiles)
    rows = result.join(profiles, ["isin", "bars"]).toPandas()
    shares = rows.filter(like="share_")
    centroids = shares.groupby(rows.cluster).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3]
    assert rows.distance.to_numpy() == pytest.approx(
        distances[rows.index, rows.cluster]
    )
    assert (distances.argmin(axis=1) == rows.cluster).mean() >= 0.99
    assert (rows.distance**2).sum() < 0.3 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()
    assert_same_rows(trading_profiles.cluster_profiles(profiles.repartition(5)), result)


@pytest.mark.parametrize("isins", ["A", "ABC"])
def test_fewer_distinct_profiles_than_clusters(spark, isins):
    times = ["07:00"] * 25 + ["15:59:59"] * 25 + ["06:59", "16:00", "9:05"]
    bars = [make_bar(isin, MONDAY, time) for isin in isins for time in times] + [
        make_bar("THIN", MONDAY)
    ]
    result = trading_profiles.cluster_profiles(
        trading_profiles.build_hourly_profiles(make_dataframe(spark, bars))
    )
    assert_same_rows(result, [(isin, 50, 0, 0.0) for isin in isins])


def test_two_distinct_profiles_form_two_clusters(spark):
    times = {"A": "07:00", "B": "07:30", "C": "15:00"}
    bars = make_dataframe(
        spark, [make_bar(isin, MONDAY, time) for isin, time in times.items()] * 50
    )
    clusters = trading_profiles.cluster_profiles(
        trading_profiles.build_hourly_profiles(bars)
    )
    first, second, third = sorted(clusters.collect())
    assert first.cluster == second.cluster != third.cluster


def test_type_imputation_is_accurate_on_held_out_securities(spark, large_dir):
    predictions = (
        plans.security_type_imputation(spark, large_dir)
        .dropna(subset="known_type")
        .toPandas()
    )
    assert len(predictions) >= 50 and predictions["isin"].str[-1].isin(["0", "1"]).all()
    assert (predictions.known_type == predictions.predicted_type).mean() >= 0.85


def test_type_imputation_does_not_leak_held_out_labels(spark):
    labels = [
        ("F", "Gold Fund", "ETF"),
        ("S", "Mill Ord", "Common stock"),
        ("HELD", "Tin Fund", "Warrant"),
        ("HELD", "Tin Fund", "Bond"),
        ("UNTYPED", "Bank Ord", None),
        (None, "Nameless", "ETF"),
    ]
    bars = make_dataframe(
        spark,
        [make_bar(i, MONDAY, security_desc=d, security_type=t) for i, d, t in labels],
    )
    assert_same_rows(
        security_types.impute_types(bars, F.col("isin") == "HELD"),
        [("HELD", "Bond", "ETF"), ("UNTYPED", None, "Common stock")],
    )
    single_class_result = security_types.impute_types(bars, F.col("isin") != "F")
    assert {row.predicted_type for row in single_class_result.collect()} == {"ETF"}
    no_labels_result = security_types.impute_types(bars, F.lit(True))
    assert {row.predicted_type for row in no_labels_result.collect()} == {None}


def test_volatility_model_recovers_simulated_garch_parameters(spark):
    rng = np.random.default_rng(11)
    days = workdays.workdays_between(date(2005, 1, 1), date(2021, 1, 1))
    rows, variance = [], 1.0
    for day in days:
        shock = math.sqrt(variance) * rng.standard_normal()
        variance = 0.05 + 0.12 * shock**2 + 0.83 * variance
        rows += [("CLUSTERED", day, shock), ("FLAT", day, 0.1)]
    rows += [("CALM", day, rng.standard_normal()) for day in days[:900]]
    rows += [("SHORT", day, rng.standard_normal()) for day in days[:19]]
    rows += [("CALM", days[-1], 900.0), ("CALM", days[-2], None)]
    report = make_dataframe(
        spark, rows, {"isin": "string", "date": "date", "pct": "double"}
    )
    calm, clustered, flat, short = sorted(fit_volatility_models(report).collect())

    assert (clustered.alpha, clustered.beta) == pytest.approx((0.12, 0.83), abs=0.04)
    assert (
        calm.days == 900 and 0 <= calm.likelihood_gain < 3 < clustered.likelihood_gain
    )
    variance = clustered.long_run_volatility**2
    for shock in (
        pct - clustered.mean_pct for isin, _, pct in rows if isin == "CLUSTERED"
    ):
        variance = (
            clustered.omega + clustered.alpha * shock**2 + clustered.beta * variance
        )
    assert clustered.next_volatility == pytest.approx(math.sqrt(variance))
    assert [row.status for row in (calm, flat, short)] == ["fitted", "pooled", "pooled"]
    assert short.days == 19 and short.next_volatility == pytest.approx(1, abs=0.4)


def test_volatility_forecast_outperforms_constant_variance_out_of_sample(
    spark, large_dir
):
    changes = filter_valid_changes(daily_report(spark, large_dir)).where(
        "weekday(date) < 5"
    )
    history_window = (
        Window.partitionBy("isin")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    folds = changes.select(
        F.concat_ws("@", "isin", "date").alias("isin"),
        F.col("pct").alias("outcome"),
        F.collect_list(F.struct("date", "pct")).over(history_window).alias("history"),
    )
    models = fit_volatility_models(folds.select("isin", F.inline("history")))
    models = models.where("status = 'fitted'")
    forecasts = models.join(folds.drop("history"), "isin").toPandas()

    def compute_qlike_loss(volatility):
        return np.mean(
            2 * np.log(volatility)
            + ((forecasts.outcome - forecasts.mean_pct) / volatility) ** 2
        )

    assert compute_qlike_loss(forecasts.next_volatility) < compute_qlike_loss(
        forecasts.long_run_volatility
    )


def test_injected_anomalies_are_flagged_with_correct_cause(spark):
    rng = np.random.default_rng(2)
    anomalies = {
        "change": {"start_price": 13.0},
        "range": {"max_price": 30.0},
        "volume": {"traded_volume": 10**7},
        "timing": {"bar_time": "23:30"},
    }
    bars = [
        make_bar(
            isin,
            day,
            f"10:{rng.integers(60):02}",
            rng.normal(10, 0.05),
            min_price=9.8,
            max_price=rng.normal(10.3, 0.05),
            traded_volume=int(rng.lognormal(7, 0.3)),
        )
        | (anomalies.get(isin, {}) if day == MONDAY else {})
        for isin in [*anomalies, "ordinary"]
        for day in workdays.workdays_between(MONDAY - timedelta(days=80), MONDAY)
    ]
    flagged = compute_anomaly_scores(make_dataframe(spark, bars)).where("needs_review")
    expected = [(cause, MONDAY, cause) for cause in anomalies]
    assert_same_rows(flagged.select("isin", "date", "main_cause"), expected)


def test_anomaly_scores_are_finite_for_edge_case_data(spark, odd_dir):
    scored = plans.unusual_day_scores(spark, odd_dir).where(
        F.col("score").between(0, 1e9)
    )
    assert_matches_sql(scored.select("isin", "date"), plans.SECURITY_DAYS_SQL, odd_dir)
