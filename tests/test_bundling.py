"""Tests for bundled shuffles of large tables, which must preserve rows in far fewer bytes. All rows are synthetic."""

from datetime import timedelta
from decimal import Decimal

import pytest

from halfspace import schemas
from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.operators import bundling, skew
from halfspace.operators.bundling import repartition_in_bundles, sum_within_partitions
from halfspace.operators.percentiles import Metric, with_percentiles
from halfspace.sources import scope
from tests.comparing import assert_same_rows
from tests.measuring import shuffled_rows
from tests.rows import NOON, make_df, values


def test_bundled_and_unbundled_rows_reach_target_partitions_unchanged(
    spark, monkeypatch
):
    monkeypatch.setattr(bundling, "MAX_BUNDLE_BYTES", 50_000)
    doubles = [None, 0.0, -0.0, 0.1 + 0.2, 1e300, float("-inf"), float("nan")]
    other_values = [
        (None, None, None, None, None),
        (-(2**63), "", False, Decimal("-1e-18"), NOON),
        (2**63 - 1, "é\0😀", True, Decimal("12.5"), NOON + timedelta(microseconds=1)),
    ]
    schema = "id int, task int, `a.b` double, whole long, target string, flag boolean, sum decimal(38,18), at timestamp"
    df = make_df(
        spark,
        schema,
        [
            (n // 2, 4 if n > 20 else n, doubles[n % 7], *other_values[n % 3])
            for n in range(3000)
        ],
    )
    df = df.withMetadata("whole", {"path": "a.whole"}).coalesce(1)
    repartitioned_df = repartition_in_bundles(df, 3, "task")
    with shuffled_rows(spark) as rows_per_stage:
        assert sorted(map(repr, repartitioned_df.collect())) == sorted(
            map(repr, df.collect())
        )
    assert 21 < sum(rows_per_stage) < 30
    assert repartitioned_df.schema == df.schema
    assert set(values(repartitioned_df, "spark_partition_id() = task % 3")) == {True}
    assert repartition_in_bundles(df.filter("id < 0"), 3, "task").count() == 0


def test_repartition_preserves_nested_and_null_type_columns(spark):
    df = project(
        spark.range(9), task="int(id)", other_fields="map('a', id)", never_sent="NULL"
    )
    assert (
        repartition_in_bundles(df, 3, "task").orderBy("task").collect() == df.collect()
    )


def test_partial_sums_avoid_shuffle_and_add_up_to_totals(spark, skewed):
    value_exprs = {
        "flag": "1Y",
        "never": "0Y",
        "units": "double(label)",
        "none": "double(NULL)",
    }
    value_exprs["exact"] = "CAST(amount / 7 AS DECIMAL(36, 18))"
    df = project(skewed, "key", **value_exprs)
    sum_exprs = {name: f"sum({name})" for name in value_exprs}
    with shuffled_rows(spark) as rows_per_stage:
        assert len(sum_within_partitions(df.coalesce(2), ["key"]).collect()) <= 2 * 38
    assert sum(rows_per_stage) == 0
    assert_same_rows(
        aggregate(sum_within_partitions(df, ["key"]), ["key"], **sum_exprs),
        aggregate(df, ["key"], **sum_exprs),
    )


def test_percentiles_are_unaffected_by_partitioning_and_skewed_cohorts(
    skewed, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 300)
    edge_case_expr = "CASE amount WHEN 1 THEN -0D WHEN 2 THEN double('NaN') WHEN 3 THEN NULL ELSE amount END"
    df = project(skewed, "id", "label", season_id="key * 100", value=edge_case_expr)
    metrics = {
        "of_most": Metric("value", among="season_id <> 700"),
        "of_few": Metric("value", among="id % 50 = 1"),
    }
    cohort_keys = ["season_id", "label"]
    actual_df = with_percentiles(df, cohort_keys, metrics, scope.SEASON_PARTITIONING)
    expected_df = with_column_exprs(
        with_percentiles(df, cohort_keys, metrics),
        _range=scope.SEASON_PARTITIONING.formula,
    ).drop("value")
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)
