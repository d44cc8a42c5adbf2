"""Player season profiles: identity, expected threat (xT) by phase of play, and finishing.

Unlike the player-match table, profiles include actions and shots from matches whose lineup omits the player.
"""

from pyspark.sql import DataFrame

from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.functions import football as fb
from halfspace.functions.numeric import (
    exact_sum,
    feed_subtotal,
    feed_total,
    per_90,
    round_half_away,
)
from halfspace.functions.threat import ADJUSTED_PLACES
from halfspace.operators.calendar import with_season
from halfspace.operators.lineups import APPEARANCE_KEY
from halfspace.operators.measures import SHOT_ADDED_VALUE
from halfspace.operators.percentiles import filter_eligible_players
from halfspace.operators.seasons import PLAYER_SEASON, last_non_null_expr

MIN_PROFILE_MINUTES = 90

# (xT total column, count column, predicate) for each phase of play. An action can belong to two phases.
_PHASES = (
    ("xt_pass_total", "passes_total", fb.IS_PASS),
    ("xt_carry_total", "carries_total", fb.IS_CARRY),
    ("xt_dribble_total", "dribbles_total", fb.IS_DRIBBLE),
    ("xt_defensive_total", "defensive_total", fb.IS_DEFENSIVE),
)


def player_identity(lineups: DataFrame) -> DataFrame:
    """Return each player's latest name, most frequent position and participation totals per season."""
    return aggregate(
        lineups,
        PLAYER_SEASON,
        player_name=last_non_null_expr("player_name"),
        position="coalesce(mode(position, true), 'Unknown')",
        matches_called="count(*)",
        starts="count_if(is_starter)",
        total_minutes="coalesce(sum(minutes_played), 0)",
    )


def _join_to_outfield_players(
    identities: DataFrame, totals: DataFrame, min_minutes: int
) -> DataFrame:
    players = filter_eligible_players(identities, min_minutes, exclude=[fb.GOALKEEPER])
    zero_filled = {
        name: f"coalesce({name}, 0)"
        for name in totals.columns
        if name not in PLAYER_SEASON
    }
    return project(
        players.join(totals, PLAYER_SEASON, "left"), *identities.columns, **zero_filled
    )


def _rate_name(total_column: str) -> str:
    return total_column.removesuffix("_total") + "_p90"


def xt_profiles(
    identities: DataFrame,
    adjusted_events: DataFrame,
    calendar: DataFrame,
    min_minutes: int = MIN_PROFILE_MINUTES,
) -> DataFrame:
    """Compute outfield players' adjusted xT and action counts by phase of play, in total and per 90 minutes."""
    xt_exprs = {
        name: f"if({condition}, xt_adjusted, 0D)" for name, _, condition in _PHASES
    } | {"xt_total": "xt_adjusted"}
    count_aggs = {name: f"count_if({condition})" for _, name, condition in _PHASES}
    xt_aggs = {
        name: exact_sum(expr, ADJUSTED_PLACES) for name, expr in xt_exprs.items()
    }
    totals = aggregate(
        with_season(
            aggregate(adjusted_events, APPEARANCE_KEY, **xt_aggs, **count_aggs),
            calendar,
        ),
        PLAYER_SEASON,
        **{name: exact_sum(name, ADJUSTED_PLACES) for name in xt_exprs},
        **{name: f"sum({name})" for name in count_aggs},
    )
    rates = {
        _rate_name(name): f"coalesce({name} * try_divide(90, total_minutes), 0D)"
        for name in (*xt_exprs, *count_aggs)
    }
    return with_column_exprs(
        _join_to_outfield_players(identities, totals, min_minutes), **rates
    )


def finishing_profiles(
    identities: DataFrame,
    shots: DataFrame,
    calendar: DataFrame,
    min_minutes: int = MIN_PROFILE_MINUTES,
) -> DataFrame:
    """Compute outfield players' goals versus expected goals, and their shooting added value (SAV).

    ``sav_per_shot`` is the mean over unblocked shots, whereas the season table divides by all shots.
    """
    match_aggs = {
        "shots": "count(*)",
        "goals": f"count_if({fb.IS_GOAL})",
        "unblocked": f"count_if({fb.IS_UNBLOCKED})",
        "xg": feed_subtotal("xg"),
        "xgot": feed_subtotal("xgot"),
        "sav": feed_subtotal(**SHOT_ADDED_VALUE),
    }
    season_aggs = {
        "shots_total": "sum(shots)",
        "goals_total": "sum(goals)",
        "xg_total": feed_total("xg"),
        "xgot_total": feed_total("xgot"),
        "finishing_skill_total": f"sum(goals) - {feed_total('xg')}",
        "sav_total": feed_total("sav"),
    }
    totals = aggregate(
        with_season(aggregate(shots, APPEARANCE_KEY, **match_aggs), calendar),
        PLAYER_SEASON,
        **season_aggs,
        sav_per_shot=f"try_divide({feed_total('sav')}, sum(unblocked))",
    )
    rates = {_rate_name(name): round_half_away(per_90(name), 3) for name in season_aggs}
    return with_column_exprs(
        _join_to_outfield_players(identities, totals, min_minutes), **rates
    )
