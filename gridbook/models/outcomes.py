"""Predict each starter's podium probability and retirement risk.

Both models are logistic regressions, scored on the latest year and trained on all earlier years. They use only features
available before the race: grid position, field size and prior-year performance.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    when,
)

from gridbook.functions.racing import is_classified, is_podium
from gridbook.models.features import prior_year_means
from gridbook.models.training import (
    Forecast,
    feature_vector,
    fit_and_reload,
    mean_squared_error,
    publish_forecast,
)
from gridbook.operators.lookups import join_lookup_tables
from gridbook.operators.master import join_races
from gridbook.schemas import SEASON_KEYS
from gridbook.sources.scratch import materialize


class _HistoryStats(NamedTuple):
    scored_year: int | None
    base_rate: float


def predict_podium(results: DataFrame, races: DataFrame, folder: str) -> Forecast:
    """Predict podium finishes, with output columns `result_id`, `podium` and `probability`.

    The baseline always predicts the podium rate of the training years.
    """
    field_sizes = results.groupBy("race_id").agg(count("*").alias("field"))
    entries = materialize(
        join_races(results, races.join(field_sizes, "race_id"), by_season=True).select(
            "result_id",
            *SEASON_KEYS,
            "driver_id",
            "constructor_id",
            "grid",
            "field",
            (
                0.5
                - (col("position_order") - 0.5) / greatest("field", "position_order")
            ).alias("pace"),
            is_podium().cast("double").alias("label"),
        )
    )
    stats = _compute_history_stats(entries)
    # Treat a pit lane start as last on the grid.
    start_position = when(col("grid") > 0, col("grid")).when(
        col("grid") <= 0, col("field")
    )
    features = {
        "start": log(coalesce(start_position, col("field") / 2)),
        "start_share": least(
            coalesce(start_position / col("field"), lit(0.5)), lit(1.0)
        ),
        "start_unknown": start_position.isNull(),
        "pit_lane": col("grid") == 0,
        "field_size": log("field"),
    }
    lookup_tables = {}
    for key in ("driver_id", "constructor_id"):
        history_exprs = {
            f"{key}_podiums": col("label") - stats.base_rate,
            f"{key}_pace": col("pace"),
        }
        lookup_tables[key] = prior_year_means(
            entries, key, shrinkage=10, **history_exprs
        )
        features |= {name: col(name) for name in history_exprs}

    def evaluate(scored: DataFrame) -> DataFrame:
        return scored.agg(
            count("*").alias("scored_rows"),
            mean_squared_error(col("probability"), col("podium")).alias(
                "squared_error"
            ),
            mean_squared_error(lit(stats.base_rate), col("podium")).alias(
                "baseline_squared_error"
            ),
        )

    predictions = _classify(
        _with_history_features(entries, lookup_tables, stats), features, stats, folder
    )
    return publish_forecast(
        predictions.toDF("result_id", "podium", "probability"), evaluate, folder
    )


def predict_retirement(results: DataFrame, races: DataFrame, folder: str) -> Forecast:
    """Predict retirements, with output columns `result_id`, `unclassified` and `risk`.

    The report includes ROC AUC and calibration metrics.
    """
    keys = ["constructor_id", "driver_id", "circuit_id"]
    label = (~is_classified()).cast("double").alias("label")
    entries = materialize(
        join_races(results, races, by_season=True).select(
            "result_id", *SEASON_KEYS, *keys, label
        )
    )
    stats = _compute_history_stats(entries)
    lookup_tables, features = {}, {}
    for key in keys:
        history_exprs = {f"{key}_retirements": col("label") - stats.base_rate}
        lookup_tables[key] = prior_year_means(
            entries, key, shrinkage=50, **history_exprs
        )
        features |= {name: col(name) for name in history_exprs}

    def evaluate(scored: DataFrame) -> DataFrame:
        labelled = scored.withColumn("label", col("unclassified").cast("double"))
        return labelled.agg(
            count("*").alias("scored_rows"),
            lit(
                BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
                    labelled
                )
            ).alias("area_under_roc"),
            avg("risk").alias("mean_risk"),
            avg("label").alias("unclassified_share"),
        )

    predictions = _classify(
        _with_history_features(entries, lookup_tables, stats), features, stats, folder
    )
    return publish_forecast(
        predictions.toDF("result_id", "unclassified", "risk"), evaluate, folder
    )


def _compute_history_stats(entries: DataFrame) -> _HistoryStats:
    yearly_counts = sorted(
        entries.groupBy("year")
        .agg(F.sum("label").alias("hits"), count("*").alias("rows"))
        .collect()
    )
    training_count = sum(row.rows for row in yearly_counts[:-1])
    base_rate = (
        sum(row.hits for row in yearly_counts[:-1]) / training_count
        if training_count
        else 0.5
    )
    return _HistoryStats(yearly_counts[-1].year if yearly_counts else None, base_rate)


def _with_history_features(
    entries: DataFrame, lookup_tables: Mapping[str, DataFrame], stats: _HistoryStats
) -> DataFrame:
    """Join prior-year features to each entry, and set `result_id` to null outside the scored year."""
    scored_id = when(col("year") == lit(stats.scored_year), col("result_id"))
    return join_lookup_tables(
        entries.withColumn("result_id", scored_id), SEASON_KEYS, lookup_tables
    )


def _classify(
    entries: DataFrame,
    features: Mapping[str, Column],
    stats: _HistoryStats,
    folder: str,
) -> DataFrame:
    """Train on prior years and return the result id, label and predicted probability for the scored year."""
    feature_table = materialize(
        entries.withColumns(dict(features)).select(
            "result_id", "year", "label", *features
        )
    )
    dataset = feature_table.withColumn("features", feature_vector(map(col, features)))
    # Add one all-zero example per class so the model can be fitted when the history is empty or has only one class.
    zero_vector = feature_vector([lit(0)] * len(features))
    synthetic_rows = entries.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), zero_vector
    )
    training = (
        dataset.filter(col("year") < lit(stats.scored_year))
        .select("label", "features")
        .union(synthetic_rows)
    )
    model = fit_and_reload(
        LogisticRegression(regParam=1e-4, tol=1e-4), training, folder
    )
    scored = model.transform(dataset.filter(col("year") == lit(stats.scored_year)))
    return scored.select(
        "result_id", col("label").cast("boolean"), vector_to_array("probability")[1]
    )
