"""Running totals in pseudo-random order, computed in parallel regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from gridbook.llm.corpus import shuffle_partitions


def with_hash_order_offset(
    df: DataFrame,
    group_col: str,
    weight: Column | None = None,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add `ahead`, the exclusive running total of `weight` (default 1 per row) per `group_col`, ordered by `lot`.

    `lot` must be a 64-bit hash and `group_col` must be non-null. The leading hash bits split each group into even
    buckets. Each bucket is sorted independently and offset by the totals of the preceding buckets. `df` is read twice.
    """
    weight = lit(1) if weight is None else weight
    bucketed = df.withColumn(
        "slice", shiftright("lot", 64 - shuffle_partitions(df).bit_length())
    )
    bucket_window = Window.partitionBy(group_col).orderBy("slice")
    bucket_offsets = (
        bucketed.groupBy(group_col, "slice")
        .agg(F.sum(weight).alias("total"))
        .select(
            group_col,
            "slice",
            (F.sum("total").over(bucket_window) - col("total")).alias("base"),
        )
    )
    row_window = (
        Window.partitionBy(group_col, "slice")
        .orderBy("lot", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("base") + F.sum(weight).over(row_window) - weight
    return bucketed.join(bucket_offsets, [group_col, "slice"]).select(
        *df.columns, offset.alias("ahead")
    )
