"""Test that approximate queries match the exact results within their documented error bounds."""

import numpy as np
import pytest

from halfspace.operators.percentiles import (
    SCOUTING_METRICS,
    Metric,
    with_approximate_percentiles,
)
from halfspace.queries import gold, quality
from halfspace.queries.statements import load_statement
from tests.comparing import run_sql
from tests.rows import make_df


def test_approx_quantiles_have_rank_error_within_one_percent(spark, export):
    sql = f"""SELECT season_id, event_category, event_action_type, list(xt_adjusted) AS truth
        FROM ({load_statement("adjusted_action_values")}) JOIN ({load_statement("current_calendar")}) USING (match_id)
        WHERE event_action_type IS NOT NULL GROUP BY ALL"""
    groups = (
        quality.approx_xt_quantiles(spark, export)
        .toPandas()
        .merge(run_sql(sql, export).to_pandas(), how="outer")
    )
    for group in groups.itertuples():
        assert group.actions == len(group.truth)
        estimates = {
            0.25: group.xt_q25,
            0.5: group.xt_median,
            0.75: group.xt_q75,
            0.95: group.xt_q95,
        }
        for quantile, estimate in estimates.items():
            assert (group.truth < estimate).sum() <= (
                quantile + 0.01
            ) * group.actions + 1
            assert (group.truth <= estimate).sum() >= (
                quantile - 0.01
            ) * group.actions - 1


def test_approx_coverage_counts_are_within_tolerance(spark, export):
    sql = f"""SELECT season_id, event_category, count() AS actions, count(DISTINCT player_id) AS truth,
            count(DISTINCT (match_id, player_id)) AS appearances
        FROM raw_events JOIN ({load_statement("current_calendar")}) USING (match_id)
        GROUP BY event_category, ROLLUP (season_id)"""
    groups = (
        quality.approx_feed_coverage(spark, export)
        .toPandas()
        .merge(run_sql(sql, export).to_pandas(), how="outer")
    )
    error = (groups.players - groups.truth).abs()
    assert (error <= np.maximum(0.15 * groups.truth, 3)).all()
    assert (error <= np.maximum(0.05 * groups.truth, 2)).mean() >= 0.95


def test_approx_global_percentiles_are_within_tolerance(spark, export):
    key_cols = ["season_id", "player_id", "position", "cohort_size"]
    exact = (
        run_sql(load_statement("global_position_percentiles"), export)
        .to_pandas()
        .set_index(key_cols)
        .sort_index()
    )
    estimates = (
        gold.approx_global_percentiles(spark, export)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert estimates.index.equals(exact.index)
    np.testing.assert_allclose(estimates[list(SCOUTING_METRICS)], exact, atol=1.5)


@pytest.mark.usefixtures("many_partitions")
def test_approx_percentiles_are_within_tolerance_across_cohort_sizes(spark):
    rng = np.random.default_rng(2)
    sizes = (1, 2, 3, 50, 126, 127, 128, 200, 300, 60_000)
    rows = [
        (size, None if value > 2 else round(value, 3))
        for size in sizes
        for value in rng.normal(size=size)
    ]
    players = make_df(spark, "size int, rate double", rows).repartition(4)
    ranked = (
        with_approximate_percentiles(players, ["size"], {"estimate": Metric("rate")})
        .toArrow()
        .to_pandas()
    )
    for size, cohort in (
        ranked.fillna({"rate": np.inf}).sort_values("rate").groupby("size")
    ):
        exact = (cohort.rate.rank(method="min") - 1) / max(size - 1, 1) * 100
        assert (cohort.estimate - exact).abs().max() <= 1.4
        assert cohort.estimate.is_monotonic_increasing
        assert cohort.estimate.between(0, 100).all()
