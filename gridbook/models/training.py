"""Shared training and evaluation helpers. Each prediction job writes its artifacts to one folder:

<folder>/model/              the trained model
<folder>/predictions.parquet the reloaded model's predictions for the held-out years
<folder>/report.parquet      one row of metrics comparing those predictions with a naive baseline
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, zeroifnull

from gridbook.sources import storage
from gridbook.sources.tables import sink_parquet, table_path

log = logging.getLogger(__name__)


class Forecast(NamedTuple):
    """Saved predictions and their evaluation metrics."""

    predictions: DataFrame
    report: dict[str, float | None]


def model_path(folder: str) -> str:
    """Return the path of the trained model within a job's folder."""
    return f"{folder}/model"


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble the features into an MLlib vector, encoding true as 1 and null as 0."""
    return array_to_vector(
        array(*(zeroifnull(feature.cast("double")) for feature in features))
    )


def save_model(model: Model, folder: str) -> None:
    """Save an MLlib model in a job's folder, refusing to overwrite anything other than an existing model."""
    spark = SparkSession.active()
    path = model_path(folder)
    if any(storage.count_entries(spark, path)) and not storage.exists(
        spark, f"{path}/metadata"
    ):
        raise ValueError(f"Not replacing {path}: it does not hold an MLlib model.")
    model.write().overwrite().save(path)


def fit_and_reload(estimator: Estimator, training: DataFrame, folder: str) -> Model:
    """Fit, save and reload a model so that evaluation uses the saved version."""
    model = estimator.fit(training)
    save_model(model, folder)
    return type(model).load(model_path(folder))


def publish_forecast(
    scored: DataFrame, evaluate: Callable[[DataFrame], DataFrame], folder: str
) -> Forecast:
    """Write the predictions, then write and log the single-row metrics report returned by `evaluate`."""
    predictions = sink_parquet(scored, table_path(folder, "predictions"))
    report = (
        sink_parquet(evaluate(predictions), table_path(folder, "report"))
        .first()
        .asDict()
    )
    log.info("Report for %s: %s", folder, report)
    return Forecast(predictions, report)


def mean_squared_error(predicted: Column, actual: Column) -> Column:
    """Return an aggregate expression for mean squared error. Boolean labels are cast to 0 and 1."""
    return avg(F.pow(predicted - actual.cast("double"), 2))
