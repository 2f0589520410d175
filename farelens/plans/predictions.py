"""Train the models and evaluate them on the holdout period after the cutoff date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelens.models.curves import cluster_curves
from farelens.models.predictors import (
    PriceDropProbability,
    FareForecast,
    FloorEstimate,
    SelloutRisk,
    fit_and_evaluate,
)
from farelens.models.weekday_effect import weekday_effect
from farelens.plans.common import resolve_output_dir
from farelens.plans.defaults import TODAY, TRAINING_CUTOFF
from farelens.sources.tables import read_table, write_parquet


def fare_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    today: date = TODAY,
    out: str | None = None,
) -> DataFrame:
    """Forecast the next day's minimum fare for each series."""
    log_df = read_table(spark, data_dir, "price_log")
    return fit_and_evaluate(
        FareForecast(), log_df, cutoff, today, resolve_output_dir(spark, out)
    )


def buy_or_wait_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    today: date = TODAY,
    out: str | None = None,
) -> DataFrame:
    """Predict the probability that a fare drops by at least 5% within three days."""
    log_df = read_table(spark, data_dir, "price_log")
    return fit_and_evaluate(
        PriceDropProbability(), log_df, cutoff, today, resolve_output_dir(spark, out)
    )


def sellout_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    today: date = TODAY,
    out: str | None = None,
) -> DataFrame:
    """Predict the probability that an available flight returns no results within two days."""
    log_df = read_table(spark, data_dir, "price_log")
    return fit_and_evaluate(
        SelloutRisk(), log_df, cutoff, today, resolve_output_dir(spark, out)
    )


def floor_estimate_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    today: date = TODAY,
    out: str | None = None,
) -> DataFrame:
    """Estimate the 10th percentile of the minimum fare over the next three days."""
    log_df = read_table(spark, data_dir, "price_log")
    return fit_and_evaluate(
        FloorEstimate(), log_df, cutoff, today, resolve_output_dir(spark, out)
    )


def price_curve_clusters(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster the fare curves for the last days before departure by shape and write the centroids."""
    assignments_df, centroids_df = cluster_curves(
        read_table(spark, data_dir, "price_log")
    )
    saved_centroids_df = write_parquet(centroids_df, resolve_output_dir(spark, out))
    return assignments_df.join(saved_centroids_df, "cluster_id").select(
        *assignments_df.columns, "centre"
    )


def adjusted_weekday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of departure weekday on price, controlling for route, site and lead time."""
    return weekday_effect(read_table(spark, data_dir, "price_log"))
