"""Training, evaluation and persistence of supervised models.

Examples have a nullable ``label`` and a ``held_out`` flag. Models are saved in the warehouse,
and the ``model_<name>`` note records each model's path, held-out metrics and baseline metrics.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, sqrt

from ledgerloom.session import side_by_side
from ledgerloom.sources.bank import Bank


class Model(Protocol):
    def transform(self, examples: DataFrame) -> DataFrame: ...

    def save(self, path: str) -> None: ...


@dataclass(frozen=True)
class Learner:
    """Model definition: ``fit`` returns a model that adds ``prediction``; ``assess`` takes training and scored test rows."""

    name: str
    fit: Callable[[DataFrame], Model]
    assess: Callable[[DataFrame, DataFrame], dict]
    load: Callable[[str], Model] = PipelineModel.load


def add_predictions(
    bank: Bank, learner: Learner, examples: DataFrame, retrain: bool
) -> DataFrame:
    """Add ``prediction`` to all examples, training a new model if none is saved or ``retrain`` is set.

    Predictions are null if training is required but there are no labelled training rows.
    """
    metadata_key = f"model_{learner.name}"
    root = bank.warehouse.folder.path
    if metadata_key in bank.warehouse.notes and not retrain:
        return learner.load(
            f"{root}/{bank.warehouse.notes[metadata_key]['path']}"
        ).transform(examples)
    training = examples.filter("label IS NOT NULL AND NOT held_out")
    if training.isEmpty():
        return examples.withColumn(
            "prediction", lit(None).cast(examples.schema["label"].dataType)
        )
    model = learner.fit(training)
    scored = model.transform(examples)
    path = bank.warehouse.new_path(metadata_key)
    metrics, _ = side_by_side(
        bank.spark,
        [
            lambda: learner.assess(
                training, scored.filter("label IS NOT NULL AND held_out")
            ),
            lambda: model.save(f"{root}/{path}"),
        ],
    )
    with bank.change() as change_set:
        change_set.note(**{metadata_key: {"path": path, **metrics}})
    return scored


def bounded_regression(
    name: str, build_feature_stages: Callable[[], list], bounds: tuple[int, int]
) -> Learner:
    """Build a single-pass ridge regression learner whose predictions are clipped to ``bounds``."""
    low, high = bounds

    def fit(training: DataFrame) -> PipelineModel:
        regression = LinearRegression(
            solver="normal", regParam=0.01, predictionCol="unbounded"
        )
        clip_sql = f"SELECT *, least(greatest(unbounded, {low}), {high}) AS prediction FROM __THIS__"
        return Pipeline(
            stages=[
                *build_feature_stages(),
                regression,
                SQLTransformer(statement=clip_sql),
            ]
        ).fit(training)

    return Learner(name, fit, _regression_errors)


def root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))


def _regression_errors(training: DataFrame, tested: DataFrame) -> dict:
    mean_label = training.agg(avg("label")).first()[0]
    metrics = tested.agg(
        count("*").alias("held_out_rows"),
        root_mean_square(col("label") - col("prediction")).alias("rmse"),
        root_mean_square(col("label") - mean_label).alias("baseline_rmse"),
    )
    return metrics.first().asDict()
