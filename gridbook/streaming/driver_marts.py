"""Incrementally maintained driver marts: standings, wins, consistency and efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc, try_divide, when
from pyspark.sql.types import DecimalType

from gridbook import schemas
from gridbook.functions.periods import quarter_number, quarter_start, utc_date
from gridbook.functions.racing import hash_bucket
from gridbook.functions.statistics import sample_deviation, square
from gridbook.operators.marts import DRIVER_COLUMNS
from gridbook.operators.relational import all_not_null
from gridbook.operators.revisions import PUBLICATION_ORDER, to_seed_messages
from gridbook.schemas import BIGINT, DOUBLE, TEXT
from gridbook.sources.scratch import materialize, scratch_scope
from gridbook.sources.versioned import NO_VERSION, VersionedTable
from gridbook.streaming.ledger import ResultLedger, apply_deltas, net_count, net_sum
from gridbook.streaming.live_table import LiveTable

_MESSAGE_SCHEMA = schemas.select_fields(
    schemas.RESULT_FEED,
    "result_id",
    *PUBLICATION_ORDER,
    "driver_id",
    "position",
    "points",
)

# Store sums and counts so that a replaced row can be retracted. Means and standard deviations are derived on read.
_METRICS_SCHEMA = schemas.columns(
    driver_id=TEXT,
    races_entered=BIGINT,
    wins=BIGINT,
    scored=BIGINT,
    points=DOUBLE,
    placed=BIGINT,
    position_sum=BIGINT,
    position_squares=DecimalType(38, 0),
)


class LiveDriverMarts(LiveTable):
    """Per-driver metrics over the latest version of each result. Each batch rewrites only the affected drivers."""

    def __init__(self, spark: SparkSession, path: str, drivers: DataFrame):
        super().__init__(spark, path)
        self.drivers = drivers
        self.results = ResultLedger(
            spark, f"{path}/results", _MESSAGE_SCHEMA, PUBLICATION_ORDER, last_wins=True
        )
        driver_bucket = hash_bucket("driver_id")
        self.figures = VersionedTable(
            spark,
            f"{path}/figures",
            _METRICS_SCHEMA,
            ["driver_id"],
            position=driver_bucket,
        )

    def seed(self, results: DataFrame) -> None:
        """Bootstrap from stored results, which any feed message supersedes. No-op if already initialized."""
        self.results.seed(to_seed_messages(results))
        self._update_figures()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(_MESSAGE_SCHEMA.names)

    def apply(self, batch: DataFrame) -> None:
        self.results.offer(batch)
        self._update_figures()

    def apply_by_quarter(self, feed: DataFrame) -> None:
        """Apply a stored feed in one batch per UTC quarter of `received_at`."""
        quarter_start_date = trunc(utc_date(col("received_at")), "quarter")
        with scratch_scope(self.spark):
            # Stage the feed partitioned by quarter, so it is scanned once and each batch reads only its own partition.
            staged_feed = materialize(
                feed.select(
                    *_MESSAGE_SCHEMA.names, quarter_start_date.alias("quarter")
                ),
                "quarter",
                rebalance=False,
            )
            for (quarter_index,) in sorted(
                staged_feed.select(quarter_number(col("quarter"))).distinct().collect()
            ):
                self.apply(
                    staged_feed.filter(
                        col("quarter") == utc_date(quarter_start(quarter_index))
                    )
                )

    def read(self) -> DataFrame:
        total_points = when(col("scored") > 0, col("points"))
        position_stddev = sample_deviation(
            col("placed"), col("position_sum"), col("position_squares")
        )
        active_drivers = self.figures.read().filter(col("races_entered") > 0)
        return active_drivers.join(self.drivers, "driver_id").select(
            *DRIVER_COLUMNS,
            total_points.alias("total_points"),
            "races_entered",
            "wins",
            (total_points / col("races_entered")).alias("points_efficiency"),
            try_divide("position_sum", "placed").alias("avg_position"),
            position_stddev.alias("position_variance"),
        )

    def _update_figures(self) -> None:
        position = col("position").cast("bigint")
        for changelog in self.results.unapplied(self.figures):
            driver_changes = changelog.filter(all_not_null("driver_id"))
            deltas = driver_changes.groupBy("driver_id").agg(
                net_count().alias("races_entered"),
                net_count(position == 1).alias("wins"),
                net_count(all_not_null("points")).alias("scored"),
                net_sum(col("points")).alias("points"),
                net_count(all_not_null("position")).alias("placed"),
                net_sum(position).alias("position_sum"),
                net_sum(square(position)).alias("position_squares"),
            )
            existing = self.figures.lookup(deltas.select("driver_id"))
            totals = apply_deltas(existing, deltas, ["driver_id"])
            with scratch_scope(self.spark):
                # The first commit scans its input for sizing before writing. Materialize to aggregate only once.
                self.figures.commit(
                    materialize(totals)
                    if self.figures.latest() == NO_VERSION
                    else totals
                )
