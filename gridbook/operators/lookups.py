"""Lookup joins that avoid repeatedly shuffling wide rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline_outer,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from gridbook.operators.relational import all_not_null, join_null_safe, union_all
from gridbook.sources.scratch import materialize
from gridbook.sources.sizing import is_large, max_group_rows, estimate_num_partitions


def join_lookup_tables(
    df: DataFrame,
    partition_cols: Sequence[str],
    tables: Mapping[str, DataFrame],
    max_keys: int = 256,
    group_of: Mapping[str, Sequence[Column]] | None = None,
) -> DataFrame:
    """Left-join each lookup table on its key in `tables` and on any `partition_cols` it contains.

    Rows with the same `partition_cols` values, such as one season's, tend to share a few join keys. A large input is
    therefore shuffled only once, by `partition_cols`, and each group is joined to a map of the rows it needs from each
    table. Groups that are too large for one task, or need more than `max_keys` keys from a table, fall back to
    sequential joins.

    When a join key determines the group (e.g. a race determines its season), `group_of` can supply the expressions
    that derive `partition_cols` from it. If the key has the same type on both sides, its table is partitioned directly,
    without first computing each group's distinct keys.
    """
    join_keys = {
        key: [key, *(name for name in partition_cols if name in table.columns)]
        for key, table in tables.items()
    }

    def join_sequentially(subset: DataFrame) -> DataFrame:
        return reduce(
            lambda acc, key: acc.join(tables[key], join_keys[key], "left"),
            tables,
            subset,
        )

    if not is_large(df):
        return join_sequentially(df)

    tables_with_group = {
        key: tables[key]
        .filter(all_not_null(key))
        .withColumns(dict(zip(partition_cols, group_exprs, strict=True)))
        for key, group_exprs in (group_of or {}).items()
        if tables[key].schema[key].dataType == df.schema[key].dataType
    }
    row_count = count("*").alias("_rows")
    required_keys = {
        key: materialize(df.groupBy(*partition_cols, key).agg(row_count))
        for key in tables
        if key not in tables_with_group
    }
    count_dfs = [*required_keys.values()] or [
        df.groupBy(*partition_cols).agg(row_count)
    ]
    count_dfs += [
        table.select(*partition_cols, lit(0).alias("_rows"))
        for table in tables_with_group.values()
    ]
    needs_fallback = (
        (count("*") > max_keys)
        | (F.sum("_rows") > max_group_rows(df.sparkSession))
        | ~all_not_null(*partition_cols)
    )
    group_flags = union_all(
        counts.groupBy(*partition_cols).agg(needs_fallback.alias("_unfit"))
        for counts in count_dfs
    )
    fallback_groups = materialize(group_flags.filter("_unfit").select(*partition_cols))
    all_groups_fit = fallback_groups.isEmpty()
    num_partitions = estimate_num_partitions(df)

    def exclude_fallback_groups(subset: DataFrame) -> DataFrame:
        return (
            subset
            if all_groups_fit
            else join_null_safe(subset, fallback_groups, partition_cols, "left_anti")
        )

    joined = exclude_fallback_groups(df).repartition(num_partitions, *partition_cols)
    for key, table in tables.items():
        values = struct(*(name for name in table.columns if name not in join_keys[key]))
        lookup_rows = (
            exclude_fallback_groups(tables_with_group[key])
            if key in tables_with_group
            else exclude_fallback_groups(required_keys[key]).join(table, join_keys[key])
        )
        lookup_maps = (
            lookup_rows.repartition(num_partitions, *partition_cols)
            .groupBy(*partition_cols, key)
            .agg(collect_list(values).alias("_matches"))
            .groupBy(*partition_cols)
            .agg(map_from_entries(collect_list(struct(key, "_matches"))).alias("_map"))
        )
        matches = inline_outer(try_element_at("_map", col(key)))
        joined = joined.join(
            lookup_maps.hint("shuffle_hash"), list(partition_cols), "left"
        ).select(*joined.columns, matches)
    return (
        joined
        if all_groups_fit
        else joined.unionByName(
            join_sequentially(
                join_null_safe(df, fallback_groups, partition_cols, "left_semi")
            )
        )
    )
