import random
from datetime import timedelta
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelens.functions.dates import utc_date
from farelens.models.curves import cluster_curves
from farelens.models.features import FEATURES, series_days
from farelens.models.predictors import (
    PriceDropProbability,
    FareForecast,
    FloorEstimate,
    SelloutRisk,
    fit_and_evaluate,
)
from farelens.models.weekday_effect import weekday_effect
from farelens.plans import predictions, predictions_sql
from farelens.plans.defaults import TRAINING_CUTOFF
from farelens.schemas import SERIES_KEY
from farelens.sources.scratch import materialize
from farelens.sources.tables import read_table
from tests.helpers import (
    TODAY,
    assert_tables_equal,
    day,
    at_hour,
    make_price_log,
    offer,
    collect_dicts,
    run_sql,
    values,
)


@pytest.fixture
def held_out(spark, data_root, tmp_path):
    """Run a model on the sf0.01 tables, validate its rows against SQL, and return its predictions and metrics."""

    def evaluate(query, sql):
        data_dir = str(data_root / "sf0.01")
        results = query(spark, data_dir, out=str(tmp_path)).toArrow()
        assert_tables_equal(results, run_sql(data_dir, sql))
        return results.to_pandas(), pd.read_parquet(tmp_path / "report").iloc[0]

    return evaluate


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_fare_forecast_beats_naive_baseline(held_out):
    pdf, report = held_out(predictions.fare_forecast, predictions_sql.NEXT_DAY_LOWS)
    rmse, naive_rmse = (
        np.sqrt(np.mean(np.log(pdf[c] / pdf.actual_low) ** 2))
        for c in ("predicted_low", "previous_low")
    )
    assert rmse <= 0.97 * naive_rmse
    assert (report.error, report.no_change_error) == pytest.approx((rmse, naive_rmse))


def test_price_drop_model_meets_auc_threshold(held_out):
    pdf, report = held_out(
        predictions.buy_or_wait_model, predictions_sql.PRICE_DROP_LABELS
    )
    assert pdf.fall_chance.between(0, 1).all()
    assert area_under_roc(pdf.fell, pdf.fall_chance) >= 0.58
    assert report.area_under_roc == pytest.approx(
        area_under_roc(pdf.fell, pdf.fall_chance), abs=0.005
    )


def test_sellout_model_meets_auc_threshold(held_out):
    pdf, _ = held_out(predictions.sellout_risk_model, predictions_sql.SELLOUT_LABELS)
    assert pdf.risk.between(0, 1).all()
    assert area_under_roc(pdf.gone, pdf.risk) >= 0.68


def test_floor_estimate_approximates_tenth_percentile(held_out):
    pdf, report = held_out(predictions.floor_estimate_model, predictions_sql.NEXT_LOWS)
    residuals = (
        np.log(pdf.next_low / floor) for floor in (pdf.floor_price, 0.9 * pdf.price)
    )
    pinball_loss, baseline_loss = (
        np.maximum(0.1 * residual, -0.9 * residual).mean() for residual in residuals
    )
    assert 0.05 <= (pdf.next_low < pdf.floor_price).mean() <= 0.17
    assert pinball_loss < baseline_loss
    assert report.mean_loss == pytest.approx(pinball_loss)


def test_fare_forecast_has_no_same_day_leakage(spark, tables, tmp_path):
    log = read_table(spark, tables, "price_log")
    perturbed = log.withColumn(
        "price",
        F.when(utc_date() >= TRAINING_CUTOFF, log.price * 3).otherwise(log.price),
    )
    forecasts = (
        fit_and_evaluate(
            FareForecast(), df, TRAINING_CUTOFF, TODAY, str(tmp_path / name)
        )
        .where(F.col("check_date") == TRAINING_CUTOFF)
        .select(*SERIES_KEY, "predicted_low")
        .toArrow()
        for name, df in {"plain": log, "shaken": perturbed}.items()
    )
    assert_tables_equal(*forecasts)


def test_features_and_labels_do_not_leak_future_data(spark, tables):
    log = read_table(spark, tables, "price_log")
    is_future = utc_date() >= TRAINING_CUTOFF
    is_sold_out = is_future & (log.row_seq % 2 == 0)
    overrides = {
        "price": F.when(~is_sold_out, log.price * 3),
        "notes": F.when(is_sold_out, "no_results"),
    }
    perturbed = log.withColumns(
        {
            name: F.when(is_future, value).otherwise(log[name])
            for name, value in overrides.items()
        }
    )
    feature_dfs = [materialize(series_days(df), "days") for df in (log, perturbed)]

    def flatten_features(df, *extra_cols):
        return df.select(
            *extra_cols,
            *(
                df.inputs[n].cast("float").alias(f"input{n}")
                for n in range(len(FEATURES))
            ),
        )

    before_cutoff = F.col("check_date") < TRAINING_CUTOFF
    assert_tables_equal(
        *(
            flatten_features(
                df.where(before_cutoff), *SERIES_KEY, "check_date"
            ).toArrow()
            for df in feature_dfs
        )
    )
    for predictor in (
        FareForecast(),
        FloorEstimate(),
        PriceDropProbability(),
        SelloutRisk(),
    ):
        predictor._learn = Mock()
        for df in feature_dfs:
            predictor.fit(df, TRAINING_CUTOFF, "unused")
        training_sets = [
            flatten_features(call.args[0], "label").toArrow()
            for call in predictor._learn.call_args_list
        ]
        assert training_sets[0].num_rows > 0
        assert_tables_equal(*training_sets)


@pytest.mark.parametrize(
    ("predictor", "column", "neutral"),
    [(PriceDropProbability, "fall_chance", 0.5), (FloorEstimate, "floor_price", 8)],
)
def test_predictions_default_to_neutral_without_history(
    spark, tmp_path, predictor, column, neutral
):
    log = make_price_log(spark, [offer(72, 8), offer(96, 7)])
    results = fit_and_evaluate(predictor(), log, TRAINING_CUTOFF, TODAY, str(tmp_path))
    assert values(results, column) == [pytest.approx(neutral)]


def test_price_curves_form_four_compact_clusters(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = predictions.price_curve_clusters(spark, data_dir).toArrow()
    assert_tables_equal(actual, run_sql(data_dir, predictions_sql.DEPARTURE_CURVES))
    curves, assigned_centroids, labels = (
        np.array(actual[name].to_pylist()) for name in ("curve", "centre", "cluster_id")
    )
    centroids = np.array(
        [curves[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert np.allclose(assigned_centroids, centroids[labels])
    assert (
        np.mean(
            ((curves[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.98
    )
    assert ((curves - assigned_centroids) ** 2).sum() <= 0.7 * (
        (curves - curves.mean(axis=0)) ** 2
    ).sum()


def test_cluster_count_is_capped_at_distinct_curve_count(spark):
    prices_by_site = {
        "flat": [5] * 6,
        "also flat": [8] * 6,
        "rising": [1, 2, 3, 4, 5, 6],
        "short": [1] * 5,
    }
    departure = at_hour(5 * 24).date()
    rows = [
        offer(24 * n, p, site=site, flight_date=departure)
        for site, prices in prices_by_site.items()
        for n, p in enumerate(prices)
    ]
    _, centroids = cluster_curves(make_price_log(spark, rows))
    assert values(centroids, "cluster_id") == [0, 1]
    assert values(centroids, "series_count") == [1, 2]


@pytest.mark.parametrize("max_direct_levels", [500, 0])
def test_weekday_factors_match_least_squares(spark, max_direct_levels):
    rng = random.Random(12)
    rows = [
        offer(
            rng.randrange(200),
            rng.uniform(1, 9),
            site=rng.choice("abc"),
            origin=str(int(rng.paretovariate(0.7))),
            flight_date=day(rng.randrange(10)),
        )
        for _ in range(500)
    ]
    rows += rows[:50]
    pdf = pd.DataFrame(rows)
    pdf["lead"] = [
        (row["flight_date"] - row["timestamp_utc"].date()) // timedelta(days=1)
        for row in rows
    ]
    pdf["weekday"] = [row["flight_date"].strftime("%A") for row in rows]
    design_matrix = pd.get_dummies(
        pdf[["origin", "site", "lead", "weekday"]].astype(str), dtype=float
    )
    effects = pd.Series(
        np.linalg.lstsq(design_matrix, np.log(pdf.price))[0], design_matrix.columns
    ).filter(like="weekday")

    actual = collect_dicts(
        weekday_effect(
            make_price_log(spark, [*rows, offer(0, 0), offer(0, None)]),
            max_direct_levels,
        )
    )
    assert {
        row["weekday"]: row["offers"] for row in actual
    } == pdf.weekday.value_counts().to_dict()
    factors = {f"weekday_{row['weekday']}": row["price_factor"] for row in actual}
    assert factors == pytest.approx(
        np.exp(effects - effects.mean()).to_dict(), rel=1e-9
    )


def test_solver_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("farelens.models.weekday_effect._STEPS_PER_LEVEL", 0)
    with pytest.raises(ArithmeticError):
        weekday_effect(
            make_price_log(
                spark, [offer(0, 1 + n * n, flight_date=day(n)) for n in range(4)]
            ),
            max_direct_levels=0,
        )
