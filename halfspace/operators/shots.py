"""Shot cleaning and cumulative match timelines."""

from pyspark.sql import DataFrame

from halfspace.frames import aggregate, project
from halfspace.functions.football import IS_ATTEMPT, IS_GOAL
from halfspace.functions.numeric import feed_subtotal, feed_total, round_half_away
from halfspace.functions.pitch import STANDARD_PITCH, Pitch


def clean_shots(raw_shots: DataFrame, pitch: Pitch = STANDARD_PITCH) -> DataFrame:
    """Filter to shot attempts, convert coordinates to metres and fill null xG with 0.

    The x axis is mirrored so that it increases towards the goal, as it does for actions.
    """
    return project(
        raw_shots.filter(IS_ATTEMPT),
        "id AS shot_id",
        "match_id",
        "time_minute AS minute",
        "player_id",
        "player_name",
        "player_position",
        "is_home",
        "shot_type",
        "situation",
        "body_part",
        x_m=round_half_away(f"(100 - player_coordinates_x) * {pitch.length / 100}D", 3),
        y_m=round_half_away(f"player_coordinates_y * {pitch.width / 100}D", 3),
        xg="coalesce(xg, 0D)",
        xgot="coalesce(xgot, 0D)",
    )


def shot_timeline(shots: DataFrame) -> DataFrame:
    """Return each match's cumulative score and xG for every minute with a shot.

    Shots are aggregated by minute before the window is applied.
    """
    minute_totals = aggregate(
        shots.filter("minute IS NOT NULL AND is_home IS NOT NULL"),
        ["match_id", "minute"],
        shots="count(*)",
        home_goals=f"count_if(is_home AND {IS_GOAL})",
        away_goals=f"count_if(NOT is_home AND {IS_GOAL})",
        home_xg=feed_subtotal("xg", "is_home"),
        away_xg=feed_subtotal("xg", "NOT is_home"),
    )
    cumulative_window = (
        "OVER (PARTITION BY match_id ORDER BY minute ROWS UNBOUNDED PRECEDING)"
    )
    return project(
        minute_totals,
        "match_id",
        "minute",
        "shots",
        **{
            name: f"sum({name}) {cumulative_window}"
            for name in ("home_goals", "away_goals")
        },
        **{
            name: feed_total(name, cumulative_window) for name in ("home_xg", "away_xg")
        },
    )
