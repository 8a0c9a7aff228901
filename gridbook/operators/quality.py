"""Data quality checks for the raw tables, and reconciliation of differences between reports."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from gridbook import schemas
from gridbook.functions.racing import (
    FINISHED_STATUS,
    RUNNING_STATUS,
    full_name,
    is_classified,
    status_matches,
)
from gridbook.operators.master import UNKNOWN_DRIVER
from gridbook.operators.relational import all_not_null, table_row_counts, union_all
from gridbook.sources.scratch import materialize
from gridbook.sources.tables import RawTables

# Row-level checks for each table.
CHECKS = {
    "drivers": ["driver_without_results"],
    "constructors": ["constructor_without_results"],
    "races": ["race_without_results", "race_without_winner"],
    "results": [
        "unknown_race",
        "unknown_driver",
        "unknown_constructor",
        "missing_points",
        "missing_position",
        "driver_twice_in_race",
    ],
}


def failing_rows(tables: RawTables) -> DataFrame:
    """Return one row per check failure: `check_name`, `table_name` and `row_key` (the primary key as a string)."""
    results, failures = tables.results, []
    # Compare the referenced ids with each dimension first. Materializing the violations gives Spark their size, so it
    # can broadcast them when small and flag all results in one pass without a shuffle.
    entry_keys = ["race_id", "driver_id"]
    duplicate_keys = (
        results.filter(all_not_null(*entry_keys))
        .groupBy(entry_keys)
        .agg(count("*").alias("cars"))
        .filter(col("cars") > 1)
    )
    flagged = results.join(materialize(duplicate_keys), entry_keys, "left")
    fk_checks = {}
    for table, entity in (
        ("drivers", "driver"),
        ("constructors", "constructor"),
        ("races", "race"),
    ):
        key = schemas.PRIMARY_KEYS[table]
        dimension_ids = getattr(tables, table).select(key, lit(True).alias("listed"))
        referenced_ids = (
            results.filter(all_not_null(key))
            .groupBy(key)
            .agg(count_if(col("position") == 1).alias("wins"))
        )
        checks = {f"{entity}_without_results": col("wins").isNull()}
        if table == "races":
            checks["race_without_winner"] = col("wins") == 0
        violations = materialize(
            referenced_ids.join(dimension_ids, key, "full").filter(
                reduce(or_, checks.values(), ~all_not_null("listed"))
            )
        )
        failures.append(_run_checks(violations.filter("listed"), table, **checks))
        flagged = flagged.join(
            violations.filter(~all_not_null("listed")).select(
                key, lit(True).alias(entity)
            ),
            key,
            "left",
        )
        fk_checks[f"unknown_{entity}"] = col(key).isNull() | col(entity)

    null_checks = {
        f"missing_{name}": col(name).isNull() for name in ("points", "position")
    }
    return union_all(
        [
            *failures,
            _run_checks(
                flagged,
                "results",
                **fk_checks,
                **null_checks,
                driver_twice_in_race=all_not_null("cars"),
            ),
        ]
    )


def summarize_audit(tables: RawTables, failures: DataFrame) -> DataFrame:
    """Return the number of checked and failing rows for each check."""
    check_names = coalesce(
        *(
            when(col("table_name") == table, lit(checks))
            for table, checks in CHECKS.items()
        )
    )
    checked_counts = table_row_counts(tables._asdict()).select(
        explode(check_names).alias("check_name"), col("row_count").alias("checked_rows")
    )
    failure_counts = failures.groupBy("check_name").agg(
        count("*").alias("failing_rows")
    )
    return checked_counts.join(failure_counts, "check_name", "left").fillna(
        0, "failing_rows"
    )


def finish_rules_compared(results: DataFrame) -> DataFrame:
    """Count, per constructor, the entries matching each of the three finish rules and those where they disagree."""
    classified = col("classified")
    finished = col("status_finished")
    running = col("running")
    finish_flags = results.filter(col("constructor_id").isNotNull()).select(
        "constructor_id",
        is_classified().alias("classified"),
        status_matches(FINISHED_STATUS).alias("status_finished"),
        status_matches(RUNNING_STATUS).alias("running"),
    )
    return finish_flags.groupBy("constructor_id").agg(
        count("*").alias("entries"),
        count_if(classified).alias("classified"),
        count_if(finished).alias("status_finished"),
        count_if(running).alias("running"),
        count_if((classified != finished) | (finished != running)).alias("disputed"),
    )


def standings_reconciliation(
    results: DataFrame, races: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Reconcile points per driver name between the standings mart and the driver view.

    The mart drops unknown drivers and the view drops unknown races, so in every row
    `mart_points - points_without_race + points_without_driver` equals `dashboard_points`.
    """
    calendar = races.select("race_id", lit(True).alias("in_calendar"))
    driver_names = drivers.select(
        "driver_id", lit(True).alias("registered"), full_name().alias("name")
    )
    known_race = col("in_calendar").isNotNull()
    known_driver = col("registered").isNotNull()

    def sum_points_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("points"))), lit(0.0))

    return (
        results.join(calendar, "race_id", "left")
        .groupBy("driver_id", "in_calendar")
        .agg(F.sum("points").alias("points"))
        .join(driver_names, "driver_id", "left")
        .groupBy(coalesce("name", lit(UNKNOWN_DRIVER)).alias("driver"))
        .agg(
            count_distinct("driver_id").alias("driver_ids"),
            sum_points_if(known_driver).alias("mart_points"),
            sum_points_if(known_race).alias("dashboard_points"),
            sum_points_if(known_driver & ~known_race).alias("points_without_race"),
            sum_points_if(known_race & ~known_driver).alias("points_without_driver"),
        )
    )


def _run_checks(rows: DataFrame, table: str, **failure_conditions: Column) -> DataFrame:
    failed_checks = array(
        *(when(condition, check) for check, condition in failure_conditions.items())
    )
    key = col(schemas.PRIMARY_KEYS[table]).cast("string")
    check_results = rows.select(
        explode(failed_checks).alias("check_name"),
        lit(table).alias("table_name"),
        key.alias("row_key"),
    )
    return check_results.filter(col("check_name").isNotNull())
