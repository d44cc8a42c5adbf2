"""Row selection, numbering and running totals within groups, designed for heavily skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lag, struct, when

from halfspace.frames import aggregate, with_column_exprs, join_null_safe
from halfspace.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key, comparing the ``precedence`` columns in order with nulls lowest.

    Unlike :func:`first_per_group`, this uses an aggregation, so it also works on streaming DataFrames.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *precedence)]
    max_rows = aggregate(
        df, keys, _best=f"max(struct({', '.join([*precedence, *other_columns])}))"
    )
    return max_rows.selectExpr(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_column: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark limits each group to ``k`` rows per task before the shuffle, so no single task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(
        f"{output_column} <= {int(k)}"
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


@dataclass(frozen=True)
class RangePartitionedWindow:
    """Window calculations that do not require an entire group to fit in one task.

    Rows are range-partitioned by group key and sort order into evenly sized partitions (slices). The window runs within
    each partition and is then adjusted by a carry-over from the group's preceding partitions. Only a partition's first
    group can have started earlier, so there is at most one carry-over row per partition, few enough to broadcast.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: SortOrder
    is_split: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> Self:
        """Range-partition ``df`` for windowing. ``order_by`` must uniquely order the rows within each group.

        Range boundaries are sampled, so the result is materialized to keep partition assignments stable.
        """
        partitioned = materialize(
            with_column_exprs(
                df.repartitionByRange(*keys, *order_by), _slice="spark_partition_id()"
            )
        )
        return cls(
            partitioned, keys, order_by, is_split=partitioned.rdd.getNumPartitions() > 1
        )

    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def with_running_sums(self, **exprs: str) -> Self:
        """Add each expression's running sum within the group, including the current row. Values must not be null."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sum_exprs = {name: f"sum({expr})" for name, expr in exprs.items()}
        df = self.sliced.withColumns(
            {
                name: F.expr(sum_expr).over(running_window)
                for name, sum_expr in sum_exprs.items()
            }
        )
        if self.is_split:
            per_partition = aggregate(self.sliced, [*self.keys, "_slice"], **sum_exprs)
            df = self._with_carry(
                df, per_partition, {name: f"sum({name})" for name in exprs}
            )
            df = with_column_exprs(
                df, **{name: f"{name} + coalesce(_carry.{name}, 0)" for name in exprs}
            )
        return replace(self, sliced=df.drop("_carry"))

    def with_previous(self, column: str, output_column: str) -> Self:
        """Add the value of ``column`` from the group's previous row (lag), or null for its first row."""
        window = self._within_slice()
        df = self.sliced.withColumns(
            {
                output_column: lag(column).over(window),
                "_step": F.row_number().over(window),
            }
        )
        if self.is_split:
            per_partition = aggregate(
                df, [*self.keys, "_slice"], _last=f"max_by({column}, _step)"
            )
            df = self._with_carry(df, per_partition, {output_column: "last(_last)"})
            df = with_column_exprs(
                df,
                **{
                    output_column: f"if(_step = 1, _carry.{output_column}, {output_column})"
                },
            )
        return replace(self, sliced=df.drop("_carry", "_step"))

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _with_carry(
        self, df: DataFrame, per_partition: DataFrame, agg_exprs: dict[str, str]
    ) -> DataFrame:
        """Add a ``_carry`` struct of aggregates over the group's preceding partitions, or null if there are none."""
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = struct(
            *(
                F.expr(expr).over(preceding).alias(name)
                for name, expr in agg_exprs.items()
            )
        )
        carry_df = per_partition.select(
            *self.keys,
            "_slice",
            when(count("*").over(preceding) > 0, carry).alias("_carry"),
        )
        return join_null_safe(
            df,
            broadcast(carry_df.filter("_carry IS NOT NULL")),
            [*self.keys, "_slice"],
            "left",
        )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_column: str
) -> DataFrame:
    """Add 1-based row numbers within each group, without requiring a group to fit in one task."""
    numbered = (
        RangePartitionedWindow.of(df, keys, order_by)
        .with_running_sums(**{output_column: "1"})
        .rows()
    )
    return with_column_exprs(
        numbered, **{output_column: f"CAST({output_column} AS INT)"}
    )
