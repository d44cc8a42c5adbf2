"""Player percentiles within cohorts, allowing for skew where one cohort holds most of the players.

A percentile is the percentage of the cohort's other rows with a strictly lower value, rounded to one decimal place.
Ties share the lower rank, a single-row cohort scores 0, and nulls tie with each other above all numeric values.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfspace.frames import aggregate, with_column_exprs, join_null_safe, project
from halfspace.functions.football import ALL_POSITIONS, GOALKEEPER
from halfspace.functions.numeric import round_half_away
from halfspace.operators.seasons import PLAYER_LABELS, PLAYER_POSITION
from halfspace.operators.skew import HotKeys, prepare_skew_join
from halfspace.sources.scope import RangePartitioning, CopartitionedJoin
from halfspace.sources.scratch import materialize

MIN_SCOUTING_MINUTES = 180
SEASON_COHORT = ("season_id", "position")
GLOBAL_COHORT = ("position",)


class Metric(NamedTuple):
    """A SQL expression to rank by. Rows that fail the ``among`` predicate are not counted and get a null percentile."""

    value: str
    among: str = "true"

    @property
    def sort_key(self) -> str:
        return f"if({self.among}, coalesce(double({self.value}), double('Infinity')), NULL)"


SCOUTING_METRICS = {
    "pct_xt": Metric("xt_p90"),
    "pct_prog_passes": Metric("prog_passes_p90"),
    "pct_passes_vol": Metric("passes_p90"),
    "pct_pass_acc": Metric("pass_accuracy_pct"),
    "pct_key_passes": Metric("key_passes_p90"),
    "pct_dribbles": Metric("dribbles_p90"),
    "pct_recoveries": Metric("recoveries_p90"),
    "pct_interceptions": Metric("interceptions_p90"),
    "pct_tackles_won": Metric("tackles_won_p90"),
    "pct_clearances": Metric("clearances_p90"),
    "pct_shots": Metric("shots_p90"),
    "pct_xg": Metric("xg_p90"),
    "pct_decision_making": Metric("coalesce(risk_reward_ratio, 0)"),
    "pct_sav_quality": Metric("sav_per_shot", among="shots_total > 0"),
}
CLUB_METRICS = {
    name: metric
    for name, metric in SCOUTING_METRICS.items()
    if name != "pct_decision_making"
}

# Per-cohort quantile sketch: the number of cut points (one less than a power of two) and their rank accuracy.
_NUM_CUT_POINTS = 127
_SKETCH_ACCURACY = 2000

_PERCENTILE_EXPR = round_half_away(
    "coalesce(try_divide(below, ranked - 1), 0D) * 100", 1
)


def filter_eligible_players(
    seasons: DataFrame,
    min_minutes: int = MIN_SCOUTING_MINUTES,
    exclude: Collection[str] = (GOALKEEPER, ALL_POSITIONS),
) -> DataFrame:
    """Keep season rows with at least ``min_minutes``. Excluding any position also drops null positions."""
    eligible = seasons.filter(col("total_minutes") >= min_minutes)
    return (
        eligible.filter(~col("position").isin(list(exclude))) if exclude else eligible
    )


def with_percentiles(
    rows: DataFrame,
    cohort: Sequence[str],
    metrics: Mapping[str, Metric],
    ranges: RangePartitioning | None = None,
) -> DataFrame:
    """Add an exact percentile per metric, and ``cohort_size``, the largest number of rows ranked by any metric.

    Sorting each cohort once per metric would send a large cohort to a single task. Instead, ranks come from a running
    sum of row counts per value. Rates are rounded, so the number of distinct values depends on their range rather
    than on the cohort size.

    If ``ranges`` gives a table's range partitioning on a cohort column, add ``_range`` and use value counts only for
    hot cohorts. The other cohorts are shuffled once and sorted within the table's write partitions.
    """
    if ranges is None:
        return _rank_by_value_counts(rows, cohort, metrics)
    rows = with_column_exprs(rows, _cohort=f"xxhash64({', '.join(cohort)})")
    hot_keys = HotKeys.among(
        aggregate(rows, ["_cohort"], size="count(*)"), ["_cohort"], "size"
    )
    non_skewed = hot_keys.without(rows) if hot_keys else rows
    partitioner = CopartitionedJoin(
        non_skewed, ranges, [ranges.column, "_cohort"], str(len(metrics))
    )
    ranked = _rank_by_range_partition(partitioner.place(non_skewed), cohort, metrics)
    if hot_keys:
        ranked = ranked.unionByName(
            with_column_exprs(
                _rank_by_value_counts(hot_keys.only(rows), cohort, metrics),
                _range=ranges.formula,
            )
        )
    return ranked.drop("_cohort")


def _unpivot_expr(metrics: Mapping[str, Metric]) -> str:
    return f"posexplode(array({', '.join(metric.sort_key for metric in metrics.values())})) AS (metric, value)"


def _pivot_exprs(metrics: Mapping[str, Metric]) -> dict[str, str]:
    percentiles = {
        name: f"max(if(metric = {index}, percentile, NULL))"
        for index, name in enumerate(metrics)
    }
    return {"cohort_size": "max(ranked)", **percentiles}


def _rank_by_range_partition(
    partitioned: DataFrame, cohort: Sequence[str], metrics: Mapping[str, Metric]
) -> DataFrame:
    """Compute percentiles with a window rank. Each row's columns are kept on its first metric to avoid a join."""
    players = with_column_exprs(
        partitioned, _row="monotonically_increasing_id()", _player="struct(*)"
    )
    unpivoted = project(
        players, "_row", "_player", "_share", *cohort, _unpivot_expr(metrics)
    )
    partition_clause = f"PARTITION BY {', '.join([*cohort, 'metric', '_share'])}"
    ranks = with_column_exprs(
        with_column_exprs(unpivoted, _player="if(metric = 0, _player, NULL)"),
        below=f"rank() OVER ({partition_clause} ORDER BY value NULLS LAST) - 1",
        ranked=f"if(value IS NULL, NULL, count(value) OVER ({partition_clause}))",
    )
    ranks = with_column_exprs(
        ranks, percentile=f"if(value IS NULL, NULL, {_PERCENTILE_EXPR})"
    )
    percentiles = aggregate(
        ranks,
        ["_row", "_share"],
        _player="first(_player, true)",
        **_pivot_exprs(metrics),
    )
    return project(percentiles, "_player.*", *_pivot_exprs(metrics)).drop("_share")


def _rank_by_value_counts(
    rows: DataFrame, cohort: Sequence[str], metrics: Mapping[str, Metric]
) -> DataFrame:
    players = materialize(with_column_exprs(rows, _row="monotonically_increasing_id()"))
    unpivoted = project(players, "_row", *cohort, _unpivot_expr(metrics)).filter(
        "value IS NOT NULL"
    )

    partition_clause = f"PARTITION BY {', '.join([*cohort, 'metric'])}"
    ranks = with_column_exprs(
        aggregate(unpivoted, [*cohort, "metric", "value"], ties="count(*)"),
        below=f"sum(ties) OVER ({partition_clause} ORDER BY value ROWS UNBOUNDED PRECEDING) - ties",
        ranked=f"sum(ties) OVER ({partition_clause})",
    )
    ranks = project(
        ranks, *cohort, "metric", "value", "ranked", percentile=_PERCENTILE_EXPR
    )
    percentiles = aggregate(
        join_null_safe(unpivoted, ranks, [*cohort, "metric", "value"]),
        ["_row"],
        **_pivot_exprs(metrics),
    )
    return players.join(percentiles, "_row", "left").drop("_row")


def _bucket_index_expr(cut_points: str, value: str) -> str:
    """Build a SQL expression that counts the sorted cut points below ``value`` using binary search."""
    steps = tuple(2**n for n in reversed(range(_NUM_CUT_POINTS.bit_length())))
    return f"aggregate(array{steps}, 0, (passed, step) -> passed + if({cut_points}[passed + step - 1] < {value}, step, 0))"


def with_approximate_percentiles(
    rows: DataFrame, cohort: Sequence[str], metrics: Mapping[str, Metric]
) -> DataFrame:
    """Approximate :func:`with_percentiles` to within 1.5 points without unpivoting the rows.

    A mergeable quantile sketch reduces each cohort to 127 cut points per metric. A row's rank is estimated from the
    number of cut points below its value.
    """
    probabilities = tuple((i + 0.5) / _NUM_CUT_POINTS for i in range(_NUM_CUT_POINTS))
    players = materialize(
        with_column_exprs(
            rows, **{name: metric.sort_key for name, metric in metrics.items()}
        )
    )
    cut_point_aggs = {
        f"_cuts_{name}": f"percentile_approx({name}, array{probabilities}, {_SKETCH_ACCURACY})"
        for name in metrics
    }
    size_aggs = {f"_size_{name}": f"count({name})" for name in metrics}
    sketches = aggregate(
        players, cohort, cohort_size="count(*)", **cut_point_aggs, **size_aggs
    )

    def percentile_expr(name: str) -> str:
        rows_below = f"rint({_bucket_index_expr(f'_cuts_{name}', name)} * _size_{name} / {_NUM_CUT_POINTS})"
        return f"if({name} IS NULL, NULL, rint(least({rows_below} / greatest(_size_{name} - 1, 1), 1) * 1000) / 10)"

    joined = join_null_safe(
        players, prepare_skew_join(sketches, *cohort), cohort, "left"
    )
    return with_column_exprs(
        joined, **{name: percentile_expr(name) for name in metrics}
    ).drop(*cut_point_aggs, *size_aggs)


def compute_scouting_percentiles(
    player_seasons: DataFrame,
    min_minutes: int = MIN_SCOUTING_MINUTES,
    ranges: RangePartitioning | None = None,
) -> DataFrame:
    """Return eligible outfield players' season rows with 14 percentiles, ranked within season and position."""
    eligible = filter_eligible_players(player_seasons, min_minutes)
    return with_percentiles(eligible, SEASON_COHORT, SCOUTING_METRICS, ranges).drop(
        "cohort_size"
    )


def club_percentiles(
    club_seasons: DataFrame, min_minutes: int = MIN_SCOUTING_MINUTES
) -> DataFrame:
    """Compute positional percentiles per player and club. Goalkeepers and null positions form their own cohorts."""
    ranked = with_percentiles(
        filter_eligible_players(club_seasons, min_minutes, exclude=()),
        SEASON_COHORT,
        CLUB_METRICS,
    )
    return project(ranked, *PLAYER_LABELS, "total_minutes", *CLUB_METRICS)


def compute_global_percentiles(
    eligible: DataFrame, approximate: bool = False
) -> DataFrame:
    """Compute the 14 percentiles of eligible players by position, across all competitions and seasons."""
    add_percentiles = with_approximate_percentiles if approximate else with_percentiles
    return project(
        add_percentiles(eligible, GLOBAL_COHORT, SCOUTING_METRICS),
        *PLAYER_POSITION,
        "cohort_size",
        *SCOUTING_METRICS,
    )
