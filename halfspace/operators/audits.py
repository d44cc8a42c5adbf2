"""Data quality checks that reconcile the layers and report data silently dropped from the gold tables."""

from pyspark.sql import DataFrame

from halfspace.frames import aggregate, with_column_exprs, project, union_all
from halfspace.functions.football import (
    IS_ATTEMPT,
    IS_GOAL,
    IS_MOVE,
    IS_OWN_GOAL,
    match_result,
)
from halfspace.functions.numeric import exact_sum
from halfspace.functions.pitch import THREAT_PLACES
from halfspace.operators.actions import COORDINATES, count_actions
from halfspace.operators.calendar import with_season
from halfspace.operators.lineups import APPEARANCE_KEY
from halfspace.operators.teams import TEAM_SEASON, filter_by_team


def _filter_by_team(df: DataFrame, team: str | None) -> DataFrame:
    """Filter to ``team`` if given; otherwise keep all rows, including those without a team name."""
    return df if team is None else filter_by_team(df, team)


def reconcile_layers(
    raw_lineups_with_teams: DataFrame,
    lineups: DataFrame,
    player_matches: DataFrame,
    team: str | None = None,
) -> DataFrame:
    """Compare each team's match, player and minute totals across the bronze, silver and gold layers.

    Silver and gold must agree. Bronze has more minutes than silver when it contains duplicate lineup rows.
    """
    layers = {
        "bronze": raw_lineups_with_teams,
        "silver": lineups,
        "gold": player_matches,
    }
    metrics = {
        "matches": "count(DISTINCT match_id)",
        "players": "count(DISTINCT player_id)",
        "minutes": "sum(minutes_played)",
    }
    all_layers = union_all(
        project(
            _filter_by_team(table, team),
            *TEAM_SEASON,
            *APPEARANCE_KEY,
            "minutes_played",
            layer=f"'{layer}'",
        )
        for layer, table in layers.items()
    )
    pivoted = aggregate(
        aggregate(all_layers, [*TEAM_SEASON, "layer"], **metrics),
        TEAM_SEASON,
        **{
            f"{name}_{layer}": f"sum(if(layer = '{layer}', nvl({name}, 0), 0))"
            for layer in layers
            for name in metrics
        },
    )
    return with_column_exprs(
        pivoted,
        minutes_match="minutes_silver = minutes_gold",
        matches_match="matches_silver = matches_gold",
        bronze_minutes_match="minutes_bronze = minutes_silver",
    )


def audit_player_match(player_matches: DataFrame, team: str | None = None) -> DataFrame:
    """Count each team's player-match rows with null xT, xG or minutes, or more passes completed than attempted."""
    return aggregate(
        _filter_by_team(player_matches, team),
        TEAM_SEASON,
        total_rows="count(*)",
        null_xt="count_if(xt_total IS NULL)",
        null_xg="count_if(xg_total IS NULL)",
        impossible_passes="count_if(passes_completed > passes_total)",
        null_minutes="count_if(minutes_played IS NULL)",
    )


def with_location_findings(events: DataFrame) -> DataFrame:
    """Add ``finding``: the first of 'no_origin', 'off_pitch' and 'no_destination' that applies, otherwise 'ok'."""
    from_x, from_y, to_x, to_y = COORDINATES
    coordinates = ", ".join(COORDINATES)
    finding = f"""CASE
        WHEN {from_x} IS NULL OR {from_y} IS NULL THEN 'no_origin'
        WHEN least({coordinates}) < 0 OR greatest({coordinates}) > 100 THEN 'off_pitch'
        WHEN {IS_MOVE} AND ({to_x} IS NULL OR {to_y} IS NULL) THEN 'no_destination'
        ELSE 'ok' END"""
    return with_column_exprs(events, finding=finding)


def filter_invalid_locations(events: DataFrame) -> DataFrame:
    """Return the actions with invalid locations, and their findings, to quarantine for review."""
    return with_location_findings(events).filter("finding != 'ok'")


def audit_locations(valued_events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the action count, match count and total ``xt_delta`` per season and finding."""
    xt_sum = exact_sum("xt_delta", THREAT_PLACES)
    findings = with_location_findings(valued_events)
    per_match = aggregate(
        findings, ["match_id", "finding"], actions="count(*)", xt_delta=xt_sum
    )
    with_season_id = with_season(per_match, calendar, "left")
    return aggregate(
        with_season_id,
        ["season_id", "finding"],
        actions="sum(actions)",
        matches="count(*)",
        xt_delta=xt_sum,
    )


def audit_coverage(
    calendar: DataFrame,
    raw_lineups: DataFrame,
    lineups: DataFrame,
    events: DataFrame,
    raw_shots: DataFrame,
) -> DataFrame:
    """Return record counts for every match in any input. Orphan records have no lineup row, so gold tables omit them."""
    sources = [
        aggregate(raw_lineups, APPEARANCE_KEY, lineup_rows="count(*)"),
        count_actions(events),
        aggregate(raw_shots, APPEARANCE_KEY, shots=f"count_if({IS_ATTEMPT})"),
        project(lineups, *APPEARANCE_KEY, "team_side", has_played="minutes_played > 0"),
    ]
    appearance_aggs = {
        name: f"max({name})"
        for name in ("lineup_rows", "actions", "shots", "team_side", "has_played")
    }
    match_aggs = {
        "lineup_rows": "sum(lineup_rows)",
        "players": "count(team_side)",
        "sides": "count(DISTINCT team_side)",
        "players_without_actions": "count_if(has_played AND actions IS NULL)",
        "actions": "sum(actions)",
        "orphan_actions": "sum(actions) FILTER (WHERE team_side IS NULL)",
        "shots": "sum(shots)",
        "orphan_shots": "sum(shots) FILTER (WHERE team_side IS NULL)",
    }
    coverage = aggregate(
        aggregate(union_all(sources), APPEARANCE_KEY, **appearance_aggs),
        ["match_id"],
        **match_aggs,
    )
    matches = project(calendar, "match_id", "season_id", "status").join(
        coverage, "match_id", "full"
    )
    return project(
        matches,
        "match_id",
        "season_id",
        "status",
        **{name: f"coalesce({name}, 0)" for name in match_aggs},
    )


def audit_results(team_matches: DataFrame, raw_shots: DataFrame) -> DataFrame:
    """Compare each gold result with the shot feed's score, which includes own goals and scorers not in the lineups."""
    goals = project(
        raw_shots.filter(f"{IS_GOAL} AND id IS NOT NULL AND is_home IS NOT NULL"),
        "match_id",
        "id",
        for_home=f"is_home != {IS_OWN_GOAL}",
    )
    scores = aggregate(
        goals.distinct(),
        ["match_id"],
        home="count_if(for_home)",
        away="count_if(NOT for_home)",
    )
    home_rows = team_matches.filter("team_side = 'home' AND goals_against IS NOT NULL")
    comparison = project(
        home_rows.join(scores, "match_id", "left").fillna(0, ["home", "away"]),
        "match_id",
        "season_id",
        gold_home_goals="goals_for",
        gold_away_goals="goals_against",
        gold_result="match_result",
        feed_home_goals="home",
        feed_away_goals="away",
        feed_result=match_result("home", "away"),
    )
    return with_column_exprs(comparison, result_differs="feed_result != gold_result")
