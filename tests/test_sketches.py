"""Tests comparing sketch and sampling estimates with exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from gridbook.operators import sketches
from gridbook.plans import insights
from gridbook.plans.statements import expand_subqueries
from gridbook.sources.tables import read_tables
from tests.building import make_race, result
from tests.comparing import as_rows, assert_same_rows, run_sql


def run_exact_sql(data_dir, sql):
    return as_rows(run_sql(data_dir, expand_subqueries(sql)))


@pytest.mark.parametrize("data", ["training_dir", "rough_dir"])
def test_active_driver_estimates_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reference_sql = """
        WITH e AS (FROM {{parts/entries}} WHERE driver_id IS NOT NULL)
        SELECT y.constructor_id, y.year, count(*) FILTER (e.year = y.year),
               count(DISTINCT driver_id) FILTER (e.year = y.year), count(DISTINCT driver_id)
        FROM (SELECT DISTINCT constructor_id, year FROM e) y
        JOIN e ON e.constructor_id = y.constructor_id AND e.year <= y.year
        GROUP BY ALL
    """
    estimates = sorted(as_rows(insights.approx_active_drivers(spark, data_dir)))
    for actual, expected in zip(
        estimates, sorted(run_exact_sql(data_dir, reference_sql)), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.05
        )


def test_yearly_sketches_have_bounded_size_and_count_returning_drivers_once(table):
    rows = [result(202300, n, f"d{n}") for n in range(40_000)] + [
        result(202400, 0, "", "solo")
    ]
    rows += [result(202400, n, f"d{n}") for n in range(20_000, 60_000)]
    yearly_df = sketches.build_driver_sketches(
        table("results", rows), table("races", [make_race(202300), make_race(202400)])
    )
    assert max(len(row.sketch) for row in yearly_df.collect()) < 17_000
    estimates = sorted(as_rows(sketches.estimate_active_drivers(yearly_df)))
    assert [row[4] for row in estimates] == pytest.approx([40_000, 60_000, 1], rel=0.03)


@pytest.mark.parametrize("data", ["training_dir", "rough_dir"])
def test_quantiles_are_observed_totals_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reference_sql = """
        SELECT year, list(total ORDER BY total)
        FROM (SELECT year, sum(points) AS total FROM {{parts/entries}} WHERE driver_id IS NOT NULL
              GROUP BY series_id, year, driver_id)
        GROUP BY year
    """
    totals = dict(run_exact_sql(data_dir, reference_sql))
    quantiles = as_rows(insights.approx_season_points_quantiles(spark, data_dir))
    assert len(quantiles) == len(totals) * len(sketches.PERCENTILES)
    for year, percentile, count, points in quantiles:
        assert count == len(totals[year]) and points in totals[year]
        min_rank = bisect_left(totals[year], points) + 1
        max_rank = bisect_right(totals[year], points)
        tolerance = count / 200 + 1
        assert min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance


def test_frequent_causes_are_found_when_cardinality_exceeds_sketch_capacity(table):
    statuses = (
        [f"note {n}" for n in range(59_000)]
        + [" ENGINE", "engine"] * 350
        + [None] * 121
        + ['a "b"\n'] * 120
    )
    statuses += ["gearbox"] * 59
    rows = [
        result(202401, n, "ada", position_text="R", status=status)
        for n, status in enumerate(statuses)
    ]
    heavy_hitters = sorted(
        as_rows(sketches.frequent_retirements(table("results", rows).repartition(3)))
    )
    assert [(row[1], row[3]) for row in heavy_hitters] == [
        ('a "b"\n', 60_000),
        ("engine", 60_000),
        ("unknown", 60_000),
    ]
    assert [row[2] for row in heavy_hitters] == pytest.approx([120, 700, 121], abs=30)


def test_retirement_counts_are_exact_for_small_input_with_empty_partitions(
    spark, rough_dir, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    reference_sql = "SELECT constructor_id, cause, retirements, sum(retirements) OVER ()::BIGINT FROM {{retirement_causes}}"
    assert_same_rows(
        insights.approx_frequent_retirements(spark, rough_dir),
        run_exact_sql(rough_dir, reference_sql),
    )


@pytest.mark.parametrize("data", ["training_dir", "rough_dir"])
def test_sample_has_expected_size_and_is_unbiased_and_deterministic(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    reference_sql = (
        "FROM {{parts/entries}} WHERE grid IS NOT NULL AND position_order IS NOT NULL"
    )
    population_pdf = (
        run_sql(data_dir, expand_subqueries(reference_sql))
        .to_pandas()
        .set_index("result_id")
    )
    sample_df = insights.sample_grid_vs_finish(spark, data_dir)
    samples_by_year = sample_df.toArrow().to_pandas().groupby("year")
    for year, stratum_pdf in population_pdf.groupby("year"):
        sample_pdf = samples_by_year.get_group(year)
        assert (
            len(sample_pdf)
            == sample_pdf.result_id.nunique()
            == min(500, len(stratum_pdf))
        )
        assert sample_pdf.weight.sum() == pytest.approx(len(stratum_pdf))
        for column in (stratum_pdf.position_order, stratum_pdf.series_id):
            assert abs(
                column[sample_pdf.result_id].mean() - column.mean()
            ) <= 5 * column.std() / np.sqrt(len(sample_pdf))

    results_df, races_df = read_tables(spark, data_dir, "results", "races")
    assert_same_rows(
        sketches.sample_grid_vs_finish(results_df.repartition(7, "status"), races_df),
        sample_df,
    )
