"""Four short-term predictors for fare series, each a linear MLlib model trained on `series_days`.

Each predictor is fitted on rows whose outcome was final before a cutoff date. The model is saved and then
reloaded for scoring.
"""

import logging
from abc import ABC, abstractmethod
from datetime import date, timedelta

from pyspark.ml import Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import aliased_columns
from farelens.models.features import (
    FEATURES,
    SELLOUT_HORIZON_DAYS,
    LOW_HORIZON_DAYS,
    series_days,
    with_feature_vector,
)
from farelens.schemas import SERIES_KEY
from farelens.sources.scratch import materialize, scratch_scope
from farelens.sources.tables import write_parquet

logger = logging.getLogger(__name__)


class Predictor(ABC):
    """Base class defining a predictor's label, eligible rows, output columns and evaluation metrics."""

    # SQL expressions over `series_days`: the filter for scorable rows, and the label (null until it is known).
    applies = "price IS NOT NULL"
    label: str
    days_ahead: int
    family = "gaussian"
    neutral_label = 0.0

    def fit(self, daily_df: DataFrame, cutoff: date, path: str) -> None:
        """Train on data observed before `cutoff` and save the model to `path`."""
        train_df = self.labelled(daily_df).filter(
            F.col("check_date") < cutoff - timedelta(days=self.days_ahead)
        )
        self._learn(train_df.select("inputs", "label")).save(path)

    def predict(self, daily_df: DataFrame, path: str) -> DataFrame:
        """Score rows with the saved model. Their outcomes need not be known."""
        model = GeneralizedLinearRegressionModel.load(path)
        return self.present(
            model.transform(with_feature_vector(daily_df.filter(self.applies)))
        )

    def labelled(self, daily_df: DataFrame) -> DataFrame:
        return (
            daily_df.filter(self.applies)
            .withColumn("label", F.expr(self.label))
            .filter("label IS NOT NULL")
        )

    def held_out(self, daily_df: DataFrame, cutoff: date, today: date) -> DataFrame:
        """Return the holdout set: rows on or after `cutoff` whose outcome was final before `today`."""
        end_date = today - timedelta(days=self.days_ahead + 1)
        return self.labelled(daily_df).filter(
            F.col("check_date").between(cutoff, end_date)
        )

    @abstractmethod
    def present(self, scored: DataFrame) -> DataFrame:
        """Convert the model's `prediction` to the output columns."""

    @abstractmethod
    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Return a single row of evaluation metrics."""

    def _learn(self, examples: DataFrame) -> Model:
        # One neutral example acts as a prior, so a log without history yields a model that predicts no change.
        neutral_cols = aliased_columns(
            inputs=f"array_repeat(0D, {len(FEATURES)})", label=F.lit(self.neutral_label)
        )
        prior = examples.sparkSession.range(1, numPartitions=1).select(*neutral_cols)
        estimator = GeneralizedLinearRegression(
            family=self.family, regParam=1e-3, tol=1e-3
        )
        return estimator.fit(with_feature_vector(examples.unionByName(prior)))


class FareForecast(Predictor):
    """Predict the next day's lowest fare."""

    label = "if(next_day_low IS NULL, NULL, greatest(-0.5D, least(0.5D, ln(next_day_low / anchor))))"
    days_ahead = 1

    def held_out(self, daily_df: DataFrame, cutoff: date, today: date) -> DataFrame:
        """Return labelled rows whose forecast date is on or after `cutoff`."""
        return self.labelled(daily_df).filter(
            F.col("check_date") >= cutoff - timedelta(days=1)
        )

    def present(self, scored: DataFrame) -> DataFrame:
        forecast_cols = aliased_columns(
            check_date="date_add(check_date, 1)",
            previous_low="low",
            actual_low="next_day_low",
            predicted_low="anchor * exp(prediction)",
        )
        return scored.select(*SERIES_KEY, *forecast_cols)

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        log_rmse = "sqrt(avg(pow(ln({} / actual_low), 2)))"
        return predictions.agg(
            *aliased_columns(
                rows="count(*)",
                error=log_rmse.format("predicted_low"),
                no_change_error=log_rmse.format("previous_low"),
            )
        )


class FloorEstimate(Predictor):
    """Estimate a price floor: the 10th percentile of the lowest fare over the next three days."""

    label = "if(next_low IS NULL, NULL, greatest(-0.7D, least(0.7D, ln(next_low / anchor))))"
    days_ahead = LOW_HORIZON_DAYS
    quantile = 0.1

    def present(self, scored: DataFrame) -> DataFrame:
        return scored.select(
            *SERIES_KEY,
            "check_date",
            "price",
            "next_low",
            *aliased_columns(floor_price="anchor * exp(prediction)"),
        )

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        def pinball_loss(floor_expr: str) -> str:
            residual = f"ln(next_low / ({floor_expr}))"
            return f"avg(greatest({self.quantile} * {residual}, {self.quantile - 1} * {residual}))"

        metrics = aliased_columns(
            rows="count(*)",
            share_undercut="avg(int(next_low < floor_price))",
            mean_loss=pinball_loss("floor_price"),
            fixed_discount_loss=pinball_loss("0.9 * price"),
        )
        return predictions.agg(*metrics)

    def _learn(self, examples: DataFrame) -> Model:
        """Fit the mean, then refit with the labels shifted by the target quantile of the residuals."""
        scored = super()._learn(examples).transform(with_feature_vector(examples))
        shift = scored.agg(
            F.percentile_approx(F.col("label") - F.col("prediction"), self.quantile)
        ).first()[0]
        return super()._learn(
            examples.withColumn("label", F.col("label") + (shift or 0.0))
        )


class _ProbabilityPredictor(Predictor):
    """Base class for binary classifiers. `outcome` and `chance` name the output label and probability columns."""

    family = "binomial"
    neutral_label = 0.5
    outcome: str
    chance: str
    shown: tuple[str, ...] = ()

    def present(self, scored: DataFrame) -> DataFrame:
        output_cols = aliased_columns(
            **{self.outcome: f"boolean({self.label})", self.chance: "prediction"}
        )
        return scored.select(*SERIES_KEY, "check_date", *self.shown, *output_cols)

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        scores = predictions.select(
            *aliased_columns(label=f"double({self.outcome})", rawPrediction=self.chance)
        )
        auc = F.when(
            F.min("label") < F.max("label"),
            BinaryClassificationEvaluator().evaluate(scores),
        )
        return scores.agg(
            *aliased_columns(
                rows="count(*)", positives="count_if(label = 1)", area_under_roc=auc
            )
        )


class PriceDropProbability(_ProbabilityPredictor):
    """Predict the probability that the fare drops by at least 5% within three days."""

    label = "double(next_low <= price * 0.95D)"
    days_ahead = LOW_HORIZON_DAYS
    outcome = "fell"
    chance = "fall_chance"
    shown = ("price",)


class SelloutRisk(_ProbabilityPredictor):
    """Predict the probability that a flight currently on sale has no offers within two days."""

    applies = "offers > 0"
    label = "double(gone)"
    days_ahead = SELLOUT_HORIZON_DAYS
    outcome = "gone"
    chance = "risk"


def fit_and_evaluate(
    predictor: Predictor, log: DataFrame, cutoff: date, today: date, output_dir: str
) -> DataFrame:
    """Write the `model`, holdout `predictions` and evaluation `report` under `output_dir`; return the predictions."""
    with scratch_scope(log.sparkSession):
        daily_df = materialize(series_days(log), "series-days")
        predictor.fit(daily_df, cutoff, f"{output_dir}/model")
        scored = predictor.predict(
            predictor.held_out(daily_df, cutoff, today), f"{output_dir}/model"
        )
        predictions = write_parquet(scored, f"{output_dir}/predictions")
    report = write_parquet(predictor.evaluate(predictions), f"{output_dir}/report")
    logger.info(
        "%s on held-out days: %s", type(predictor).__name__, report.first().asDict()
    )
    return predictions
