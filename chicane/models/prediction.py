"""Logistic regression models that predict a starter's outcome from grid position and race history."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    lit,
    log,
    when,
    year,
)

from chicane.functions.outcomes import flag, is_podium
from chicane.models.fitting import MAX_ITERATIONS, require_convergence
from chicane.operators.skew import get_max_group_size
from chicane.operators.steps import StepWindow
from chicane.sources.storage import Workspace, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HistoricalRateFeature:
    """A group's outcome rate over earlier race days, smoothed towards the prior (`typical_rate`).

    `prior_starts` is the number of starts at which the observed rate and the prior have equal weight.
    """

    group: tuple[str, ...]
    prior_starts: float


@dataclass(frozen=True)
class PredictionTarget:
    """A binary target. `label` names the 0/1 label column and `estimate` the predicted probability column."""

    label: str
    estimate: str
    happened: Callable[[], Column]
    typical_rate: float
    histories: tuple[HistoricalRateFeature, ...]


PODIUM = PredictionTarget(
    "is_podium",
    "probability",
    lambda: is_podium(col("position_order")),
    typical_rate=0.15,
    histories=(
        HistoricalRateFeature(("driver_id",), 5),
        HistoricalRateFeature(("constructor_id", "year"), 5),
    ),
)

DNF = PredictionTarget(
    "is_dnf",
    "risk",
    lambda: col("finished") == 0,
    typical_rate=0.2,
    histories=(
        HistoricalRateFeature(("driver_id",), 40),
        HistoricalRateFeature(("constructor_id",), 20),
        HistoricalRateFeature(("circuit",), 100),
    ),
)


def build_examples(results: DataFrame, target: PredictionTarget) -> DataFrame:
    """Build one labelled example per `dated_results` row. Its `inputs` use only data known before race day."""
    labelled_df = results.withColumn(target.label, flag(target.happened()))
    has_grid_position = coalesce(col("grid") > 0, lit(False))
    log_grid = when(has_grid_position, log("grid")).otherwise(0.0)
    features = [flag(has_grid_position), log_grid, log_grid * log_grid]

    joined_df = labelled_df
    for index, rate_feature in enumerate(target.histories):
        totals = {f"starts_{index}": lit(1), f"cases_{index}": col(target.label)}
        window = StepWindow(rate_feature.group, "race_day")
        # Few drivers have many results, but most teams and circuits do.
        if "driver_id" in rate_feature.group:
            joined_df = window.accumulate(
                joined_df, totals, get_max_group_size(results, "driver_id")
            )
        else:
            joined_df = window.attach(joined_df, window.table(labelled_df, totals))
        starts, positives = (coalesce(name, lit(0)) for name in totals)
        smoothed_rate = (
            positives + rate_feature.prior_starts * target.typical_rate
        ) / (starts + rate_feature.prior_starts)
        features.append(log(smoothed_rate / (1 - smoothed_rate)))
    return joined_df.select(
        "result_id", "year", "race_day", target.label, array(*features).alias("inputs")
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("inputs")))


def train(
    examples: DataFrame,
    target: PredictionTarget,
    model_path: str,
    max_iterations: int = MAX_ITERATIONS,
) -> None:
    """Fit a model to convergence on the output of `build_examples` and save it, overwriting any existing model."""
    estimator = LogisticRegression(
        labelCol=target.label, family="binomial", regParam=1e-4, tol=1e-4
    )
    model = estimator.setMaxIter(max_iterations).fit(_with_feature_vector(examples))
    require_convergence(
        f"The model of {target.label}", model.summary.totalIterations, max_iterations
    )
    model.write().overwrite().save(model_path)


def score(examples: DataFrame, target: PredictionTarget, model_path: str) -> DataFrame:
    """Add a saved model's predicted probability to the output of `build_examples`."""
    scored_df = (
        LogisticRegressionModel.load(model_path)
        .setProbabilityCol("chances")
        .transform(_with_feature_vector(examples))
    )
    return scored_df.select(
        *examples.columns, vector_to_array(col("chances"))[1].alias(target.estimate)
    )


def evaluate(
    scored_df: DataFrame, target: PredictionTarget, training_rate: float
) -> DataFrame:
    """Return one row of metrics. `baseline_error` is the mean squared error of always predicting `training_rate`."""
    label = col(target.label)
    estimate = col(target.estimate)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=target.estimate, labelCol=target.label, numBins=0
    )
    auc = evaluator.evaluate(scored_df)
    return scored_df.agg(
        count("*").alias("rows"),
        avg(label).alias("actual_rate"),
        avg(estimate).alias("mean_estimate"),
        avg((estimate - label) ** 2).alias("squared_error"),
        avg((label - training_rate) ** 2).alias("baseline_error"),
        when(F.min(label) < F.max(label), auc).alias("area_under_roc"),
    )


def train_and_predict(
    results: DataFrame,
    target: PredictionTarget,
    last_training_year: int,
    output_dir: str,
) -> DataFrame:
    """Train on seasons up to and including `last_training_year`, and score the later ones.

    Writes `model`, `predictions` and the `quality` metrics to `output_dir`, and returns the predictions.
    """
    is_holdout = col("year") > last_training_year
    # A race date may fall outside its season. To prevent data leakage, never train on rows dated after
    # the cutoff year, and use the prior instead of the model for holdout rows dated in or before it.
    in_training_period = year(date_from_unix_date("race_day")) <= last_training_year
    prior_rate = lit(target.typical_rate)
    training_rate = coalesce(avg(when(~is_holdout, col(target.label))), prior_rate)

    with Workspace(results.sparkSession, "examples") as workspace:
        examples, metrics = workspace.save_and_measure(
            build_examples(results, target), training_rate=training_rate
        )
        train_df = examples.where(~is_holdout & in_training_period)
        holdout_df = examples.where(is_holdout)
        if train_df.isEmpty():
            logger.warning(
                "There is nothing to learn from, so every %s is the typical one",
                target.estimate,
            )
            scored_df = holdout_df.withColumn(target.estimate, prior_rate)
        else:
            train(train_df, target, f"{output_dir}/model")
            leakage_free_estimate = when(in_training_period, prior_rate).otherwise(
                col(target.estimate)
            )
            scored_df = score(holdout_df, target, f"{output_dir}/model").withColumn(
                target.estimate, leakage_free_estimate
            )
        predictions = write_table(
            scored_df.drop("race_day", "inputs"), f"{output_dir}/predictions"
        )

    report = write_table(
        evaluate(predictions, target, metrics["training_rate"]), f"{output_dir}/quality"
    )
    logger.info(
        "Quality of %s after %d: %s",
        target.estimate,
        last_training_year,
        report.first().asDict(),
    )
    return predictions
