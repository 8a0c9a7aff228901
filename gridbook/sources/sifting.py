"""Prefilter a join input to exclude rows that cannot match, without shuffling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from gridbook.sources.sizing import is_large

_MAX_HASHES = 2**22


def split_by_hash_filter(
    df: DataFrame, lookup_df: DataFrame, *keys: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into candidate rows that may match `lookup_df` on `keys` and rows that definitely do not.

    Only hashes are broadcast, at most `_MAX_HASHES` of them. If `df` is not large, every row is a candidate.
    """
    if not is_large(df):
        return df, df.limit(0)
    key_hash = pmod(xxhash64(*keys), lit(_MAX_HASHES))
    hashes = broadcast(lookup_df.select(key_hash.alias("_hash")).distinct())
    condition = key_hash == col("_hash")
    return df.join(hashes, condition, "left_semi"), df.join(
        hashes, condition, "left_anti"
    )
