"""Join and aggregation helpers for skewed data, where a few hot keys have too many rows for one task."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from halfspace.sources.scratch import materialize

MAX_ROWS_PER_KEY = 200_000

# Assumes rows with a few numeric columns, for which the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Caps the broadcast size. Any key outside the top 10,000 has under 0.01% of the rows, so it goes through the regular
# shuffle, where adaptive query execution can still split its partition.
_MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """A small, non-empty DataFrame of skewed key values."""

    keys: DataFrame

    @classmethod
    def among(cls, key_sizes: DataFrame, keys: Sequence[str], size: str) -> Self | None:
        """Return the largest keys whose ``size`` column exceeds ``MAX_ROWS_PER_KEY``, or None if there are none."""
        largest = (
            key_sizes.filter(col(size) > MAX_ROWS_PER_KEY)
            .orderBy(desc(size))
            .limit(_MAX_HOT_KEYS)
        )
        hot_keys = materialize(largest.select(*keys))
        return None if hot_keys.isEmpty() else cls(hot_keys)

    def only(self, rows: DataFrame) -> DataFrame:
        return rows.join(broadcast(self.keys), self.keys.columns, "semi")

    def without(self, rows: DataFrame) -> DataFrame:
        return rows.join(broadcast(self.keys), self.keys.columns, "anti")


def broadcast_if_small(narrow_df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the measured row ``count`` is within the limit; otherwise return the input unchanged."""
    return broadcast(narrow_df) if count <= MAX_BROADCAST_ROWS else narrow_df


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, by ``keys`` or round-robin.

    Use this for data that is more expensive to process than its size suggests.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def join_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    """Filter both sides to the hot keys, repartition ``rows`` evenly and broadcast join ``lookup_df``."""
    return repartition_evenly(hot_keys.only(rows)).join(
        broadcast(hot_keys.only(lookup_df)), keys, how
    )


def join_many_to_one(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Inner or left join to a lookup table with one row per key, using a separate broadcast join for hot keys."""
    if hot_keys is None:
        return rows.join(lookup_df, keys, how)
    return (
        hot_keys.without(rows)
        .join(lookup_df, keys, how)
        .unionByName(join_hot_keys(rows, lookup_df, keys, how, hot_keys))
    )


def prepare_skew_join(lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition the small side of a join on ``keys`` so that Spark can split the other side's skewed partitions.

    Spark only splits them if both sides are shuffled for that join, not if one is already partitioned by an
    aggregation. Hashing the keys instead of using round-robin keeps the partitioning deterministic across task retries.
    """
    return lookup_df.repartition(xxhash64(*keys))


def broadcast_or_prepare_skew_join(
    narrow_df: DataFrame, count: int, *keys: str
) -> DataFrame:
    """Broadcast the small side if its measured row ``count`` allows; otherwise prepare a skew join on ``keys``."""
    return (
        broadcast(narrow_df)
        if count <= MAX_BROADCAST_ROWS
        else prepare_skew_join(narrow_df, *keys)
    )
