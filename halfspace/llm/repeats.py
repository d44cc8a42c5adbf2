"""Handle duplicate ids before an operator partitions its input into blocks by id."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from halfspace.frames import aggregate, with_column_exprs, join_null_safe, project
from halfspace.operators.ordering import first_per_group
from halfspace.operators.skew import MAX_BROADCAST_ROWS, repartition_evenly


def _apply_to_duplicate_ids(
    rows: DataFrame, id_column: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which must leave rows with a unique id unchanged. Null is treated as a regular id.

    Ids are counted first to avoid shuffling the rows whose id is unique.
    """
    duplicate_ids = (
        aggregate(rows, [id_column], copies="count(*)")
        .filter("copies > 1")
        .select(id_column)
    )
    if not (num_duplicate_ids := duplicate_ids.count()):
        return rows
    if num_duplicate_ids > MAX_BROADCAST_ROWS:
        return transform(rows)
    unique_rows, duplicate_rows = (
        join_null_safe(rows, broadcast(duplicate_ids), [id_column], how)
        for how in ("anti", "semi")
    )
    return unique_rows.unionByName(transform(duplicate_rows))


def deduplicate_by_id(rows: DataFrame, id_column: str, *order_by: Column) -> DataFrame:
    """Keep the first row per id according to ``order_by``, dropping rows with a null id.

    Each task emits only one row per duplicate id, even if that id accounts for most of the table.
    """
    rows_with_id = rows.filter(col(id_column).isNotNull())
    return _apply_to_duplicate_ids(
        rows_with_id, id_column, lambda df: first_per_group(df, [id_column], order_by)
    )


def with_copy_numbers(rows: DataFrame, id_column: str) -> DataFrame:
    """Add a ``copy`` column numbering identical rows from 0, so a hash can distinguish them regardless of partitioning.

    To avoid skew, identical rows are counted within each task, then expanded again in chunks of about the square root
    of their count, so no single task handles all of them.
    """

    def number_copies(duplicate_rows: DataFrame) -> DataFrame:
        counts = with_column_exprs(
            aggregate(duplicate_rows, rows.columns, copies="count(*)"),
            run_length="ceil(sqrt(copies))",
        )
        runs = with_column_exprs(
            counts, run_start="explode(sequence(0L, copies - 1, run_length))"
        )
        copy_expr = (
            "explode(sequence(run_start, least(run_start + run_length, copies) - 1))"
        )
        return project(
            repartition_evenly(runs, *rows.columns, "run_start"),
            *rows.columns,
            copy=copy_expr,
        )

    return _apply_to_duplicate_ids(
        with_column_exprs(rows, copy="0L"), id_column, number_copies
    )
