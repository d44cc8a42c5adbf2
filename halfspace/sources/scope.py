"""Track the keys affected by an incremental update, to avoid reading or shuffling the rest of a large table."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from halfspace.frames import aggregate, with_column_exprs, join_null_safe, project
from halfspace.operators.bundling import repartition_in_bundles
from halfspace.operators.skew import MAX_BROADCAST_ROWS
from halfspace.sources.scratch import materialize

# Maximum number of intervals in a filter pushed down to the Parquet scan; above this, the closest ones are merged.
# Dozens make a stage's generated method too long for the JVM to compile, which makes every row many times slower.
_MAX_INTERVALS = 4

# Broadcast threshold for keys, in values (rows x columns), so a single-column key allows more rows than a composite one.
MAX_BROADCAST_VALUES = 3 * MAX_BROADCAST_ROWS

# A range with more rows than this is split across several tasks, so that each can sort its rows in memory.
MAX_ROWS_PER_SHARE = 1_000_000

# Row count at which the shuffle savings from bundling rows outweigh the cost of starting Python workers.
MIN_ROWS_TO_COPARTITION = 250_000


class RangePartitioning(NamedTuple):
    """Partitions a column into ranges of ``2 ** bits`` consecutive integers or seconds. Nulls go to range 0."""

    column: str
    bits: int

    @property
    def formula(self) -> str:
        return f"coalesce(shiftright(CAST({self.column} AS BIGINT), {self.bits}), 0)"


# The feed assigns match and season IDs in creation order, so new rows fall into only a few partitions.
MATCH_PARTITIONING = RangePartitioning("match_id", 12)
SEASON_PARTITIONING = RangePartitioning("season_id", 8)


class CopartitionedJoin:
    """Co-partitions join inputs by output range, so that the wider result is written without another shuffle or sort.

    Each range is split into buckets (``_share``) by a hash of ``keys``, which must start with the partition column. The
    bucket count depends on the sum of the SQL expression ``size`` over the range's rows in ``sizes_df``, which must
    cover every range to be repartitioned.
    """

    def __init__(
        self,
        sizes_df: DataFrame,
        ranges: RangePartitioning,
        keys: Sequence[str],
        size: str = "1",
    ) -> None:
        spark = sizes_df.sparkSession
        self._ranges = ranges
        self._keys = keys
        self.key = ["_range", keys[0], "_share", *keys[1:]]
        totals = sorted(
            aggregate(
                with_column_exprs(sizes_df, _range=ranges.formula),
                ["_range"],
                size=f"sum({size})",
            ).collect()
        )
        bucket_counts = [math.ceil(row.size / MAX_ROWS_PER_SHARE) for row in totals]
        columns = {
            "_range": [row[0] for row in totals],
            "_shares": bucket_counts,
            "_last": list(accumulate(bucket_counts)),
        }
        self._shares = spark.createDataFrame(
            pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
        )
        total_rows = sum(row.size for row in totals)
        required_tasks = math.ceil(2 * total_rows / MAX_ROWS_PER_SHARE)
        self.is_bundled = total_rows >= MIN_ROWS_TO_COPARTITION
        self._tasks = (
            min(
                max(required_tasks, 4 * spark.sparkContext.defaultParallelism),
                sum(bucket_counts),
            )
            or 1
        )

    def place(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by bucket. Grouping the result by ``key`` needs no further shuffle."""
        return self._sent(
            rows,
            f"pmod(xxhash64({', '.join(f'bigint({key})' for key in self._keys)}), _shares)",
        )

    def join(
        self, partitioned_df: DataFrame, right_df: DataFrame, how: str
    ) -> DataFrame:
        """Run any inner or left join. A right side with only the first key is replicated to all buckets of its range."""
        if set(self._keys) <= set(right_df.columns):
            return partitioned_df.join(
                self.place(right_df).hint("merge"), self.key, how
            )
        return partitioned_df.join(
            self._sent(right_df, "explode(sequence(0L, _shares - 1))").hint("merge"),
            self.key[:3],
            how,
        )

    def _sent(self, rows: DataFrame, bucket_expr: str) -> DataFrame:
        rows = with_column_exprs(rows, _range=self._ranges.formula).join(
            broadcast(self._shares), "_range"
        )
        rows = with_column_exprs(
            with_column_exprs(rows, _share=bucket_expr), _share="int(_last - _share)"
        )
        rows = rows.drop("_last", "_shares")
        if self.is_bundled:
            return repartition_in_bundles(rows, self._tasks, "_share")
        return rows.repartitionById(self._tasks, "_share")


class KeyScope:
    """The distinct keys in ``rows``, made up of the partition column of ``ranges`` and any ``other_keys``."""

    def __init__(
        self, rows: DataFrame, ranges: RangePartitioning, *other_keys: str
    ) -> None:
        self.ranges = ranges
        self.keys = materialize(project(rows, ranges.column, *other_keys).distinct())
        values_df = with_column_exprs(
            self.keys, range=ranges.formula, value=f"CAST({ranges.column} AS BIGINT)"
        )
        range_stats = aggregate(
            values_df,
            ["range"],
            size="count(*)",
            least="min(value)",
            greatest="max(value)",
        ).collect()
        self.size = sum(stats.size for stats in range_stats)
        self.touched = {stats.range for stats in range_stats}
        self._intervals = sorted(
            (stats.least, stats.greatest)
            for stats in range_stats
            if stats.least is not None
        )

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in scope."""
        return self._join(rows.filter(self._within_intervals()), "semi")

    def without(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        can_broadcast = self.size * len(self.keys.columns) <= MAX_BROADCAST_VALUES
        return join_null_safe(
            rows,
            broadcast(self.keys) if can_broadcast else self.keys,
            self.keys.columns,
            how,
        )

    def _within_intervals(self) -> Column:
        """Build a pushdown predicate that skips row groups, even when an old key lies far from the new ones."""
        column = col(self.ranges.column)
        data_type = self.keys.schema[0].dataType
        intervals = self._intervals
        widest_gaps = sorted(
            range(1, len(intervals)),
            key=lambda i: intervals[i - 1][1] - intervals[i][0],
        )[: _MAX_INTERVALS - 1]
        groups = (
            intervals[start:end]
            for start, end in pairwise(sorted({0, *widest_gaps, len(intervals)}))
        )
        bounds = (
            [lit(bound).cast(data_type) for bound in (group[0][0], group[-1][1])]
            for group in groups
        )
        return reduce(or_, (column.between(*pair) for pair in bounds), column.isNull())


def get_match_scope(rows: DataFrame) -> KeyScope:
    """Return the scope of the non-null match IDs in ``rows``."""
    return KeyScope(rows.filter("match_id IS NOT NULL"), MATCH_PARTITIONING)
