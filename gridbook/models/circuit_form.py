"""Predict each driver's performance at each circuit, in positions gained relative to the field average."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, zeroifnull

from gridbook.models.features import field_means, position_gain
from gridbook.models.training import (
    Forecast,
    mean_squared_error,
    model_path,
    publish_forecast,
)
from gridbook.operators.master import join_races
from gridbook.operators.relational import all_not_null
from gridbook.operators.sequences import build_sequences
from gridbook.sources.scratch import materialize
from gridbook.sources.sizing import repartition_if_large
from gridbook.sources.tables import read_output_table, sink_parquet, table_path

_DRIVER_CIRCUIT_KEY = ["driver_id", "circuit_id"]


@dataclass(frozen=True)
class CircuitFormModel:
    """An additive model of a driver's overall `form` and per-circuit `affinity`. Unseen circuits use form only."""

    form: DataFrame
    affinity: DataFrame

    @classmethod
    def fit(
        cls,
        gains: DataFrame,
        target_year: int | None,
        yearly_decay: float = 0.5,
        form_shrinkage: float = 5.0,
        affinity_shrinkage: float = 10.0,
    ) -> CircuitFormModel:
        """Fit on `entries` and total `gain` per driver, circuit and year, weighting form towards recent years.

        A key may span several rows. Each shrinkage parameter pulls its term towards 0 like that many zero-gain entries.
        """
        weight = F.pow(yearly_decay, lit(target_year) - 1 - col("year"))
        weighted_mean = F.sum(weight * col("gain")) / (
            F.sum(weight * col("entries")) + form_shrinkage
        )
        driver_years = build_sequences(
            gains,
            ["driver_id", "year"],
            ["circuit_id", "gain"],
            within=gains.select("driver_id"),
        )
        residual_sum = F.sum(
            col("gain") - col("entries") * (col("year_gain") / col("year_entries"))
        )
        return cls(
            form=gains.groupBy("driver_id").agg(weighted_mean.alias("form")),
            affinity=driver_years.total(year_gain="gain", year_entries="entries")
            .rows.groupBy(_DRIVER_CIRCUIT_KEY)
            .agg(
                (residual_sum / (F.sum("entries") + affinity_shrinkage)).alias(
                    "affinity"
                )
            ),
        )

    def save(self, path: str) -> None:
        """Save the model as two Parquet tables, since it grows with the number of drivers."""
        sink_parquet(self.form, table_path(path, "form"))
        sink_parquet(self.affinity, table_path(path, "affinity"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CircuitFormModel:
        """Load a saved model."""
        return cls(
            read_output_table(spark, table_path(path, "form")),
            read_output_table(spark, table_path(path, "affinity")),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `raced_before` and `predicted_gain` to driver-circuit pairs. Drivers not seen in training are dropped."""
        joined = pairs.join(
            repartition_if_large(self.affinity, *_DRIVER_CIRCUIT_KEY),
            _DRIVER_CIRCUIT_KEY,
            "left",
        ).join(self.form, "driver_id")
        return joined.select(
            *pairs.columns,
            col("affinity").isNotNull().alias("raced_before"),
            (col("form") + zeroifnull("affinity")).alias("predicted_gain"),
        )


def predict_circuit_form(results: DataFrame, races: DataFrame, folder: str) -> Forecast:
    """Train on earlier years and score the latest year's driver-circuit pairs. The baseline predicts 0."""
    valid_results = results.filter(all_not_null("driver_id", "position_order"))
    races_with_means = races.filter(all_not_null("circuit_id")).join(
        field_means(valid_results), "race_id"
    )
    # A driver rarely races at a circuit twice in a year, so pre-aggregating here is not worth the shuffle.
    entries = join_races(valid_results, races_with_means, by_season=True)
    gains = materialize(
        entries.select(
            *_DRIVER_CIRCUIT_KEY,
            "year",
            lit(1).alias("entries"),
            position_gain().alias("gain"),
        )
    )
    (latest_year,) = gains.agg(F.max("year")).first()
    CircuitFormModel.fit(
        gains.filter(col("year") < lit(latest_year)), latest_year
    ).save(model_path(folder))

    actual_gain = avg("gain").alias("actual_gain")
    pairs = (
        gains.filter(col("year") == lit(latest_year))
        .groupBy(_DRIVER_CIRCUIT_KEY)
        .agg(actual_gain)
    )
    scored = CircuitFormModel.load(results.sparkSession, model_path(folder)).predict(
        pairs
    )

    def evaluate(predictions: DataFrame) -> DataFrame:
        return predictions.agg(
            count("*").alias("scored_rows"),
            sqrt(mean_squared_error(col("predicted_gain"), col("actual_gain"))).alias(
                "error"
            ),
            sqrt(mean_squared_error(lit(0.0), col("actual_gain"))).alias(
                "baseline_error"
            ),
        )

    return publish_forecast(
        scored.select(
            *_DRIVER_CIRCUIT_KEY, "raced_before", "actual_gain", "predicted_gain"
        ),
        evaluate,
        folder,
    )
