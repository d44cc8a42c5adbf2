"""Test summary statistics and row sampling."""

from collections import Counter

import numpy as np
import pytest

from halfspace.operators.profiling import xt_distribution
from halfspace.operators.sampling import sample_rows
from halfspace.queries import quality
from halfspace.queries.statements import load_statement
from tests.comparing import run_sql
from tests.rows import make_df, values


def test_summary_statistics_match_numpy(spark):
    groups = {
        "many": np.random.default_rng(1).integers(-50, 50, 501) / 1000,
        "equal": [0.1] * 3,
        "two": [0.1, 0.2],
    }
    rows = [
        ("passes", name, float(value))
        for name, group in {**groups, "one": [0.5], None: [1]}.items()
        for value in group
    ]
    actions = make_df(
        spark,
        "event_category string, event_action_type string, xt_adjusted double",
        rows,
    )
    stats_by_type = {
        row.event_action_type: row[2:] for row in xt_distribution(actions).collect()
    }
    for name, x in groups.items():
        expected = (
            len(x),
            np.mean(x),
            np.std(x, ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        assert stats_by_type[name] == pytest.approx(expected)
    assert stats_by_type["equal"][2] == 0
    assert stats_by_type["one"] == (1, 0.5, None, *[0.5] * 5)
    assert None not in stats_by_type


def test_sample_depends_on_seed_not_partitioning_or_row_order(skewed):
    sample = values(sample_rows(skewed), "draw_no", "id")
    assert [draw_no for draw_no, _ in sample] == [1, 2, 3, 4, 5]
    assert (
        values(
            sample_rows(skewed.repartition(3).sortWithinPartitions("amount")),
            "draw_no",
            "id",
        )
        == sample
    )
    assert values(sample_rows(skewed, seed=1), "draw_no", "id") != sample


def test_duplicate_rows_are_sampled_individually_without_replacement(spark, skewed):
    small_df = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert values(sample_rows(small_df), "key") == [1, 1, None]
    assert sample_rows(small_df.limit(0)).collect() == []
    key_counts = Counter(values(sample_rows(skewed.select("key"), 200), "key"))
    assert 75 < key_counts[5] < 125
    assert 30 < key_counts[None] < 70


def test_silver_samples_are_subsets_of_source_tables(spark, export):
    sql = f"""SELECT 'actions', match_id, player_id, event_category, x_origen_m, y_origen_m
            FROM ({load_statement("silver_actions")}) WHERE player_coordinates_x IS NOT NULL
        UNION ALL SELECT 'shots', match_id, player_id, shot_type, x_m, y_m FROM ({load_statement("silver_shots")})
        UNION ALL SELECT 'lineups', match_id, player_id, position, NULL, NULL FROM ({load_statement("silver_lineups")})"""
    source_rows = {tuple(row.values()) for row in run_sql(sql, export).to_pylist()}
    sample = quality.sample_silver_rows(spark, export).collect()
    assert sorted(row[:2] for row in sample) == [
        (name, n) for name in ("actions", "lineups", "shots") for n in range(1, 6)
    ]
    assert {(row[0], *row[2:]) for row in sample} <= source_rows
