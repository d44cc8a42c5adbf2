"""Team reports: match logs, standings, form and pitch maps. Teams are identified only by name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.functions.football import league_points
from halfspace.functions.numeric import (
    exact_round,
    exact_sum,
    from_fixed_point,
    round_half_away,
    to_fixed_point,
)
from halfspace.functions.pitch import THREAT_PLACES
from halfspace.operators.actions import count_actions
from halfspace.operators.lineups import APPEARANCE_KEY
from halfspace.operators.measures import MEASURE_PLACES
from halfspace.operators.ordering import RangePartitionedWindow, add_row_numbers
from halfspace.operators.skew import HotKeys, join_many_to_one

TEAM_SEASON = ["season_id", "team_name"]

_FIXTURE_COLUMNS = ("round", "match_id", "team_side")


def filter_by_team(df: DataFrame, team: str | None = None) -> DataFrame:
    """Filter to ``team``, or to all rows with a non-null team name by default."""
    return df.filter(
        "team_name IS NOT NULL" if team is None else col("team_name") == team
    )


def _with_opponent(team_matches: DataFrame) -> DataFrame:
    return filter_by_team(team_matches).filter("goals_against IS NOT NULL")


def team_match_log(team_matches: DataFrame, team: str | None = None) -> DataFrame:
    """Return each team's match log per season, with opponent, score, xG, xT and possession."""
    metric_exprs = {
        "score": "goals_for || ' - ' || goals_against",
        "shots_goals": "format_string('%s (%s)', shots_for, goals_for)",
        **{
            name: round_half_away(name, 2)
            for name in ("xg_for", "xg_against", "xg_diff")
        },
        **{
            name: exact_round(name, MEASURE_PLACES, 2)
            for name in ("xt_total", "xt_conceded", "xt_turnover_risk")
        },
        "possession_proxy_pct": "possession_proxy_pct",
    }
    match_columns = (*_FIXTURE_COLUMNS, "opponent_name", "match_result")
    match_log = project(
        filter_by_team(team_matches, team), *TEAM_SEASON, *match_columns, **metric_exprs
    )
    numbered = add_row_numbers(match_log, TEAM_SEASON, _FIXTURE_COLUMNS, "match_no")
    return project(numbered, *TEAM_SEASON, "match_no", *match_columns, *metric_exprs)


def league_table(team_matches: DataFrame) -> DataFrame:
    """Rank each season's teams by points, goal difference and goals scored, using only matches with both lineups."""
    agg_exprs = {
        "played": "count(*)",
        "won": "count_if(match_result = 'W')",
        "drawn": "count_if(match_result = 'D')",
        "lost": "count_if(match_result = 'L')",
        "points": f"sum({league_points('match_result')})",
        "goals_for": "sum(goals_for)",
        "goals_against": "sum(goals_against)",
        **{
            name: exact_sum(name, MEASURE_PLACES)
            for name in ("xg_for", "xg_against", "xt_total", "xt_conceded")
        },
    }
    sort_order = [
        desc("points"),
        expr("goals_for - goals_against").desc(),
        desc("goals_for"),
        "team_name",
    ]
    standings = add_row_numbers(
        aggregate(_with_opponent(team_matches), TEAM_SEASON, **agg_exprs),
        ["season_id"],
        sort_order,
        "place",
    )
    return project(standings, *TEAM_SEASON, "place", *agg_exprs)


def rolling_form(team_matches: DataFrame, window_size: int = 5) -> DataFrame:
    """Return each team's season points to date after every match, and its form over the last ``window_size`` matches.

    Rolling sums are computed as the cumulative sum minus its value ``window_size`` matches earlier in the season.
    """
    match_metrics = project(
        _with_opponent(team_matches),
        *TEAM_SEASON,
        *_FIXTURE_COLUMNS,
        earned=league_points("match_result"),
        xg_edge=to_fixed_point("xg_diff", MEASURE_PLACES),
        xt_edge=to_fixed_point("xt_total - xt_conceded", MEASURE_PLACES),
    )
    season_window = RangePartitionedWindow.of(
        match_metrics, TEAM_SEASON, _FIXTURE_COLUMNS
    )
    running_totals = season_window.with_running_sums(
        match_no="1", points="earned", xg="xg_edge", xt="xt_edge"
    ).rows()
    lagged_totals = project(
        running_totals,
        *TEAM_SEASON,
        match_no=f"match_no + {int(window_size)}",
        before="struct(points, xg, xt)",
    )
    match_count = f"least(match_no, {int(window_size)})"
    return project(
        running_totals.join(lagged_totals, [*TEAM_SEASON, "match_no"], "left"),
        *TEAM_SEASON,
        "int(match_no) AS match_no",
        *_FIXTURE_COLUMNS,
        points_to_date="points",
        form_matches=match_count,
        form_points="points - coalesce(before.points, 0)",
        form_xg_diff=f"{from_fixed_point('xg - coalesce(before.xg, 0D)', MEASURE_PLACES)} / {match_count}",
        form_xt_diff=f"{from_fixed_point('xt - coalesce(before.xt, 0D)', MEASURE_PLACES)} / {match_count}",
    )


def zone_threat_map(valued_events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Return the action count, xT created, xT risked and share of team xT created per team, season and origin zone.

    Silver actions already have the team and season columns; other inputs get them from a join to ``lineups``.
    """
    zone_exprs = {"zone_x": "xt_zona_x_origen", "zone_y": "xt_zona_y_origen"}
    zoned_events = with_column_exprs(valued_events, **zone_exprs).dropna(
        subset=list(zone_exprs)
    )
    if not set(TEAM_SEASON) <= set(zoned_events.columns):
        hot_keys = HotKeys.among(
            count_actions(valued_events), APPEARANCE_KEY, "actions"
        )
        zoned_events = join_many_to_one(
            zoned_events,
            project(lineups, *APPEARANCE_KEY, *TEAM_SEASON),
            APPEARANCE_KEY,
            "inner",
            hot_keys,
        )
    zone_totals = aggregate(
        filter_by_team(zoned_events),
        [*TEAM_SEASON, "zone_x", "zone_y"],
        actions="count(*)",
        xt_created=exact_sum("xt_delta", THREAT_PLACES),
        xt_risked=exact_sum("xt_turnover_risk", THREAT_PLACES),
    )
    xt_created = to_fixed_point("xt_created", THREAT_PLACES)
    return with_column_exprs(
        zone_totals,
        team_share=f"try_divide({xt_created}, sum({xt_created}) OVER (PARTITION BY season_id, team_name))",
    )
