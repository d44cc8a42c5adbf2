"""Player season aggregates: totals, efficiency ratios and rates per 90 minutes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.functions.football import ALL_POSITIONS
from halfspace.functions.numeric import per_90, percentage, round_half_away
from halfspace.operators.measures import MEASURES
from halfspace.sources.scope import RangePartitioning, CopartitionedJoin

PLAYER_SEASON = ["season_id", "player_id"]
PLAYER_POSITION = [*PLAYER_SEASON, "position"]
PLAYER_LABELS = [*PLAYER_SEASON, "player_name", "team_name", "position"]

# The input has one row per match and player, so the row count is the match count, unused substitutes included.
_PARTICIPATION_AGGS = {
    "total_minutes": "sum(minutes_played)",
    "matches_played": "count(*)",
    "matches_started": "count_if(is_starter)",
    "sub_appearances": "count_if(NOT is_starter AND minutes_played > 0)",
    "matches_timed": "count(minutes_played)",
}

# Pack round and match id into one numeric key. Spark can take its maximum without the sort that a struct requires.
_MATCH_ORDER = f"round * {2**64}BD + match_id"

_TOTAL_COLUMNS = """
    total_minutes matches_played matches_started sub_appearances avg_minutes_per_match
    xt_total xt_passes xt_carries xt_turnover_risk_total prog_passes_total prog_carries_total
    passes_total passes_completed crosses_total crosses_completed key_passes_total assists_total
    dribbles_total dribbles_completed recoveries_total interceptions_total tackles_total tackles_won_total
    clearances_total blocks_total shots_total goals_total xg_total xgot_total sav_total
""".split()

# Maps each rate column to (total column, decimal places).
RATES = {
    "xt_p90": ("xt_total", 4),
    "xt_passes_p90": ("xt_passes", 4),
    "xt_carries_p90": ("xt_carries", 4),
    "xt_turnover_risk_p90": ("xt_turnover_risk_total", 4),
    "prog_passes_p90": ("prog_passes_total", 2),
    "prog_carries_p90": ("prog_carries_total", 2),
    "passes_p90": ("passes_total", 2),
    "key_passes_p90": ("key_passes_total", 2),
    "assists_p90": ("assists_total", 2),
    "dribbles_p90": ("dribbles_total", 2),
    "recoveries_p90": ("recoveries_total", 2),
    "interceptions_p90": ("interceptions_total", 2),
    "tackles_won_p90": ("tackles_won_total", 2),
    "clearances_p90": ("clearances_total", 2),
    "shots_p90": ("shots_total", 2),
    "xg_p90": ("xg_total", 4),
    "goals_p90": ("goals_total", 2),
}
CLUB_RATES = {**RATES, "xgot_p90": ("xgot_total", 4), "sav_p90": ("sav_total", 4)}


def last_non_null_expr(column: str, order: str = "round, match_id") -> str:
    """Build a SQL aggregate for the last non-null value of ``column`` when sorted by ``order``."""
    return f"max(if({column} IS NULL, NULL, struct({order}, {column}))).{column}"


def _aggregate_by_club(
    player_matches: DataFrame, keys: Sequence[str] = PLAYER_LABELS
) -> DataFrame:
    measure_aggs = {
        measure.in_season: measure.total(measure.name) for measure in MEASURES
    }
    return aggregate(
        player_matches,
        keys,
        last_match=f"max({_MATCH_ORDER})",
        **_PARTICIPATION_AGGS,
        **measure_aggs,
    )


def _finalize_totals(totals: DataFrame, *extra_columns: str) -> DataFrame:
    with_avg_minutes = with_column_exprs(
        totals,
        avg_minutes_per_match=round_half_away(
            "try_divide(total_minutes, matches_timed)", 1
        ),
    )
    return project(with_avg_minutes, *PLAYER_LABELS, *_TOTAL_COLUMNS, *extra_columns)


def aggregate_season_totals(
    player_matches: DataFrame, ranges: RangePartitioning | None = None
) -> DataFrame:
    """Aggregate each player's season by position, with a rollup across positions as position 'TOTAL'.

    Both grains derive from small per-club subtotals, so match rows are shuffled once. Uses the latest name and team.
    If the target table's ``ranges`` are given, aggregate within its write partitions and add ``_range``.
    """
    partition_columns = ["_range", "_share"] if ranges else []
    if ranges:
        partitioned = CopartitionedJoin(player_matches, ranges, PLAYER_SEASON).place(
            player_matches
        )
        club_totals = _aggregate_by_club(
            partitioned, [*PLAYER_LABELS, *partition_columns]
        )
    else:
        club_totals = _aggregate_by_club(player_matches).repartition(*PLAYER_SEASON)
    totals = aggregate(
        with_column_exprs(
            club_totals,
            position=f"explode(array_distinct(array(position, '{ALL_POSITIONS}')))",
        ),
        [*PLAYER_POSITION, *partition_columns],
        **{
            name: last_non_null_expr(name, "last_match")
            for name in ("player_name", "team_name")
        },
        **{name: f"sum({name})" for name in _PARTICIPATION_AGGS},
        **{measure.in_season: measure.total(measure.in_season) for measure in MEASURES},
    )
    return _finalize_totals(totals, *partition_columns).drop("_share")


def with_efficiency_ratios(totals: DataFrame) -> DataFrame:
    """Add the seven efficiency metrics. A ratio with a zero denominator is null, not 0."""
    return with_column_exprs(
        totals,
        pass_accuracy_pct=percentage("passes_completed", "passes_total"),
        cross_accuracy_pct=percentage("crosses_completed", "crosses_total"),
        dribble_success_pct=percentage("dribbles_completed", "dribbles_total"),
        tackle_success_pct=percentage("tackles_won_total", "tackles_total"),
        sav_per_shot=round_half_away("try_divide(sav_total, shots_total)", 4),
        finishing_skill_total=round_half_away("goals_total - xg_total", 2),
        risk_reward_ratio=round_half_away(
            "try_divide(xt_total, xt_turnover_risk_total)", 2
        ),
    )


def with_per_90_rates(
    totals: DataFrame, rates: Mapping[str, tuple[str, int]] = RATES
) -> DataFrame:
    """Add rates per 90 minutes, which are null for a player without minutes."""
    return with_column_exprs(
        totals,
        **{
            name: round_half_away(per_90(total), decimals)
            for name, (total, decimals) in rates.items()
        },
    )


def player_season(
    player_matches: DataFrame, ranges: RangePartitioning | None = None
) -> DataFrame:
    """Build the master player table: :func:`aggregate_season_totals` with efficiency ratios and per-90 rates."""
    return with_per_90_rates(
        with_efficiency_ratios(aggregate_season_totals(player_matches, ranges))
    )


def club_season(player_matches: DataFrame) -> DataFrame:
    """Aggregate each player's season by club, position and name spelling, so a transfer produces two rows."""
    return with_per_90_rates(
        with_efficiency_ratios(_finalize_totals(_aggregate_by_club(player_matches))),
        CLUB_RATES,
    )
