"""Test that the skew-resistant ordering operators match standard window functions."""

import pytest
from pyspark.sql.functions import desc

from halfspace.frames import with_column_exprs
from halfspace.operators.ordering import RangePartitionedWindow, max_row_per_key
from tests.comparing import assert_same_rows
from tests.rows import make_df, values


@pytest.mark.usefixtures("many_partitions")
def test_range_partitioned_window_matches_standard_window_and_splits_hot_key(skewed):
    range_window = RangePartitionedWindow.of(skewed, ["key"], [desc("amount"), "id"])
    result = range_window.with_previous("label", "before").with_running_sums(
        place="1", total="amount + nvl(before, 0)"
    )
    window = "OVER (PARTITION BY key ORDER BY amount DESC, id)"
    lagged_df = with_column_exprs(skewed, before=f"lag(label) {window}")
    assert_same_rows(
        result.rows(),
        with_column_exprs(
            lagged_df,
            place=f"count(*) {window}",
            total=f"sum(amount + nvl(before, 0)) {window}",
        ),
    )
    assert max(values(range_window.sliced.groupBy("_slice").count(), "count")) < 400


def test_max_row_per_key_preserves_entire_row(spark):
    df = make_df(
        spark,
        "key int, first int, other string",
        [(1, 2, None), (1, 1, "a"), (1, None, "z"), (2, None, None)],
    )
    assert values(max_row_per_key(df, ["key"], ["first"]), "key", "first", "other") == [
        (1, 2, None),
        (2, None, None),
    ]
