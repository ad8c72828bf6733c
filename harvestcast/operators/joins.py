"""Lookup joins that handle skewed join keys."""

from pyspark.sql import DataFrame


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table aggregated by the join keys, preserving skew join optimization.

    Spark broadcasts the lookup table if it is small enough. Otherwise it splits skewed partitions of
    `df`, but only if both sides come directly from a shuffle. The join would reuse the aggregate's
    existing partitioning, so the lookup table is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), keys, how)


def join_lookup_no_broadcast(
    df: DataFrame, lookup_df: DataFrame, keys: str | list[str]
) -> DataFrame:
    """Run `join_lookup` as a shuffle hash join, for when Spark greatly underestimates the size of `df`.

    When tasks open files themselves, Spark estimates the size from the list of paths and would collect all
    records on the driver to broadcast them. Here only the lookup table is held in memory, one partition at a time.
    """
    return join_lookup(df, lookup_df.hint("shuffle_hash"), keys)
