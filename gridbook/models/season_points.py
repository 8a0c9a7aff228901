"""Forecast each driver's final season points from the first half of the season."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    when,
)

from gridbook.models.training import (
    Forecast,
    feature_vector,
    fit_and_reload,
    mean_squared_error,
    publish_forecast,
)
from gridbook.operators.master import build_race_entries
from gridbook.operators.relational import all_not_null, join_null_safe
from gridbook.schemas import SEASON_KEYS
from gridbook.sources.scratch import materialize


def forecast_season_points(
    results: DataFrame, races: DataFrame, folder: str
) -> Forecast:
    """Compute `half_points`, `actual_points` and `forecast_points` per season and driver for the latest two years.

    The latest year may be incomplete, so the previous year is also held out and used for evaluation. The baseline is
    `projected_points`: first-half points extrapolated to the full season.
    """
    valid_results = results.filter(all_not_null("driver_id"))
    first_half = _first_half_stats(valid_results, races)
    (latest_year,) = (
        races.join(valid_results.select("race_id").distinct(), "race_id")
        .agg(F.max("year"))
        .first()
    )
    evaluation_year = lit(latest_year) - 1

    features = _features()
    dataset = first_half.withColumns(
        {
            "label": col("actual_points") - col("half_points"),
            "features": feature_vector(features.values()),
        }
    )
    # Add one all-zero example (no remaining races, so no remaining points) so the model can be fitted without history.
    synthetic_row = results.sparkSession.range(1).select(
        lit(0.0), feature_vector([lit(0)] * len(features))
    )
    training = (
        dataset.filter(col("year") < evaluation_year)
        .select("label", "features")
        .union(synthetic_row)
    )
    model = fit_and_reload(LinearRegression(regParam=0.01), training, folder)

    scored = model.transform(dataset.filter(col("year") >= evaluation_year)).select(
        *SEASON_KEYS,
        "driver_id",
        "half_points",
        "actual_points",
        (col("half_points") + greatest("prediction", lit(0.0))).alias(
            "forecast_points"
        ),
        try_divide(col("half_points") * col("last_round"), "half_round").alias(
            "projected_points"
        ),
    )

    def evaluate(predictions: DataFrame) -> DataFrame:
        return predictions.filter(col("year") == evaluation_year).agg(
            count("*").alias("scored_rows"),
            sqrt(
                mean_squared_error(col("forecast_points"), col("actual_points"))
            ).alias("error"),
            sqrt(
                mean_squared_error(col("projected_points"), col("actual_points"))
            ).alias("baseline_error"),
        )

    return publish_forecast(scored, evaluate, folder)


def _first_half_stats(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return first-half statistics and final points per season and driver, for drivers with a first-half start."""
    in_first_half = col("round") <= col("half_round")
    calendars = (
        races.groupBy(*SEASON_KEYS)
        .agg(F.max("round").alias("last_round"), collect_list("round").alias("rounds"))
        .withColumn("half_round", floor(col("last_round") / 2))
        .withColumn(
            "races_to_come",
            size(F.filter("rounds", lambda round_no: round_no > col("half_round"))),
        )
        .drop("rounds")
    )
    driver_stats = materialize(
        build_race_entries(
            results, races.join(calendars, list(SEASON_KEYS)), by_season=True
        )
        .groupBy(*calendars.columns, "driver_id")
        .agg(
            F.sum("points").alias("actual_points"),
            F.sum(when(in_first_half, col("points"))).alias("half_points"),
            count_if(in_first_half).alias("starts"),
            F.max(when(in_first_half, col("round"))).alias("last_seen"),
            avg(when(in_first_half & (col("grid") > 0), F.pow("grid", -0.5))).alias(
                "qualifying"
            ),
        )
        .filter(col("starts") > 0)
    )
    field_stats = driver_stats.groupBy(*SEASON_KEYS).agg(
        (F.sum("half_points") / F.sum("starts")).alias("field_rate"),
        avg("qualifying").alias("field_qualifying"),
        F.max("starts").alias("most_starts"),
        F.max("last_seen").alias("latest_round"),
    )
    return join_null_safe(driver_stats, field_stats, SEASON_KEYS)


def _features() -> dict[str, Column]:
    """Build three estimates of remaining points, plus their interactions with two signals of continued participation."""
    rates = {
        "own": col("half_points") / col("starts"),
        "field": col("field_rate"),
        "qualifying": col("field_rate")
        * coalesce(col("qualifying") / col("field_qualifying"), lit(1.0)),
    }
    participation_weights = {
        "always": lit(1),
        "regular": col("starts") / col("most_starts"),
        "current": (col("last_seen") == col("latest_round")).cast("int"),
    }
    return {
        f"{rate_name}_{weight_name}": rate * weight * col("races_to_come")
        for rate_name, rate in rates.items()
        for weight_name, weight in participation_weights.items()
    }
