"""The master table: results joined to calendar, driver and team, as the base of all analyses.

An *entry* is a result whose race is in the calendar, with missing points counted as 0. The analyses go by display
name, so namesakes merge, and so do all drivers or teams without a name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from gridbook import schemas
from gridbook.functions.parsing import parse_double
from gridbook.functions.racing import full_name, season_key
from gridbook.operators.lookups import join_lookup_tables
from gridbook.sources.sizing import is_large, is_small

UNKNOWN_DRIVER = "Unknown Driver"
UNKNOWN_TEAM = "Unknown Team"

MASTER_COLUMNS = (
    *schemas.RESULTS.names,
    "series_id",
    "year",
    "round",
    "race_name",
    "date",
    "driver",
    "team",
)


def join_races(
    results: DataFrame, races: DataFrame, by_season: bool = False
) -> DataFrame:
    """The results whose race is known, with that race's columns. Its name becomes `race_name`.

    Large results stream past a hash table of their partition's races, so that they are neither sorted nor spilled.

    Ask for `by_season` if an aggregate per season follows. Large tables are then joined by season, and the round, one
    of at most 100, is only checked. Hashing the whole race_id would scatter a driver's season over the cluster, and the
    aggregate would find nothing to combine before its shuffle.
    """
    calendar = races.withColumnRenamed("name", "race_name")
    large = is_large(results)
    if large:
        calendar = calendar.hint("shuffle_hash")
    if not by_season or _has_string_race_ids(races) or (not large and is_small(races)):
        return results.join(calendar, "race_id")
    listed = calendar.withColumn("listed_season", season_key()).withColumnRenamed(
        "race_id", "listed_race"
    )
    # Written as a difference, the second test is not taken for a part of the join key.
    same_race = (season_key() == col("listed_season")) & (
        col("race_id") - col("listed_race") == 0
    )
    return results.join(listed, same_race).drop("listed_season", "listed_race")


def build_race_entries(
    results: DataFrame, races: DataFrame, by_season: bool = False
) -> DataFrame:
    """`with_calendar`, with missing points counted as 0. Figures that came as text are typed, or else null."""
    return _cast_numeric_columns(join_races(results, races, by_season))


def race_partition_key(rows: DataFrame) -> Column:
    """A value that at most 100 races share, as a rule a season's. It decides where rows go, never what comes out."""
    return col("race_id") if _has_string_race_ids(rows) else season_key()


def _has_string_race_ids(rows: DataFrame) -> bool:
    return rows.schema["race_id"].dataType == schemas.TEXT


def _cast_numeric_columns(entries: DataFrame) -> DataFrame:
    untyped = [
        name
        for name in ("grid", "position_order")
        if entries.schema[name].dataType != schemas.INT
    ]
    typed = {
        "points": zeroifnull(parse_double(col("points"))),
        "date": col("date").try_cast("date"),
        **{name: parse_double(col(name)).try_cast("int") for name in untyped},
    }
    return entries.withColumns(
        {name: value for name, value in typed.items() if name in entries.columns}
    )


def master_results(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """One row per entry with its race, driver and team. Unknown drivers and teams never remove a row."""
    return Entries.from_tables(results, races, drivers, constructors).select(
        *MASTER_COLUMNS
    )


@dataclass(frozen=True)
class _NameLookup:
    """The display names that go in `column`, looked up by the id in `key`."""

    column: str
    key: str
    unknown: str
    table: DataFrame

    def attach(self, rows: DataFrame) -> DataFrame:
        return self.fill(rows.join(self.table, self.key, "left"))

    def fill(self, named: DataFrame) -> DataFrame:
        return named.withColumn(self.column, coalesce(self.column, lit(self.unknown)))

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        # The inner join lets the filter reach the table of names, which leaves a handful of ids to look for.
        named = (
            self.attach(rows)
            if name == self.unknown
            else rows.join(self.table, self.key)
        )
        return named.filter(col(self.column) == name)


@dataclass(frozen=True)
class Entries:
    """The master table as the analyses use it.

    `Entries(master)` wraps a table that already has the `driver` and `team` columns. `Entries.from_tables` holds the
    names back instead: an analysis then joins only the names that it needs, and only after summing by id, so that the
    fact rows are shuffled once rather than three times. Until entries are narrowed or extended, they also remember
    their `sources`, the results and races, so that `select` can fetch calendar and names in one shuffle.
    """

    rows: DataFrame
    pending: tuple[_NameLookup, ...] = ()
    sources: tuple[DataFrame, DataFrame] | None = None

    @classmethod
    def from_tables(
        cls,
        results: DataFrame,
        races: DataFrame,
        drivers: DataFrame,
        constructors: DataFrame | None = None,
        by_season: bool = False,
    ) -> Entries:
        """Entries from the raw tables. Only team analyses need `constructors`. `by_season` is `with_calendar`'s."""
        people = drivers.select("driver_id", full_name().alias("driver"))
        pending = [_NameLookup("driver", "driver_id", UNKNOWN_DRIVER, people)]
        if constructors is not None:
            teams = constructors.select("constructor_id", col("name").alias("team"))
            pending.append(_NameLookup("team", "constructor_id", UNKNOWN_TEAM, teams))
        return cls(
            build_race_entries(results, races, by_season),
            tuple(pending),
            (results, races),
        )

    def only(self, **selection: object) -> Entries:
        """The entries whose columns have the given values. A value of `None` selects all."""
        chosen = {
            column: value for column, value in selection.items() if value is not None
        }
        rows = self.rows
        lookups = {names.column: names for names in self.pending}
        for column, value in chosen.items():
            rows = (
                lookups.pop(column).keep(rows, value)
                if column in lookups
                else rows.filter(col(column) == value)
            )
        return replace(
            self,
            rows=rows,
            pending=tuple(lookups.values()),
            sources=None if chosen else self.sources,
        )

    def with_columns(self, **columns: Column) -> Entries:
        """The entries with more columns to select or group by."""
        return replace(self, rows=self.rows.withColumns(columns), sources=None)

    def select(self, *columns: str) -> DataFrame:
        """The given columns of every entry."""
        wanted = [names for names in self.pending if names.column in columns]
        if not (
            wanted and self.sources and is_large(self.sources[0])
        ) or _has_string_race_ids(self.sources[0]):
            return self._named(self.rows, columns).select(*columns)
        results, races = self.sources
        calendar = races.withColumnRenamed("name", "race_name")
        details = [
            name for name in calendar.columns if name in columns or name == "race_id"
        ]
        tables = {"race_id": calendar.select(*details, lit(True).alias("_listed"))}
        tables |= {names.key: names.table for names in wanted}
        block = race_partition_key(results)
        found = join_lookup_tables(
            results.withColumn("_block", block),
            ["_block"],
            tables,
            group_of={"race_id": [block]},
        )
        rows = _cast_numeric_columns(found.filter("_listed"))
        for names in wanted:
            rows = names.fill(rows)
        return rows.select(*columns)

    def totals(
        self,
        keys: Sequence[str],
        measures: Mapping[str, Column],
        merge: Mapping[str, Callable[[str], Column]] | None = None,
    ) -> DataFrame:
        """Aggregate `measures` by `keys`. Ids that share a name are combined by sum, or as `merge` says."""
        ids = {
            names.column: names.key for names in self.pending if names.column in keys
        }
        by_id = self.rows.groupBy([ids.get(key, key) for key in keys]).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )
        if not ids:
            return by_id
        merged = ((merge or {}).get(name, F.sum)(name).alias(name) for name in measures)
        return self._named(by_id, keys).groupBy(*keys).agg(*merged)

    def _named(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        for names in self.pending:
            if names.column in columns:
                rows = names.attach(rows)
        return rows
