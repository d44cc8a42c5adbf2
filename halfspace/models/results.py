"""Predict home win, draw and away win probabilities from both teams' earlier matches in the season."""

from pyspark.sql import DataFrame

from halfspace.frames import aggregate, with_column_exprs, project, union_all
from halfspace.functions.numeric import from_fixed_point, to_fixed_point
from halfspace.models.classifier import clamp, fit_classifier, held_out
from halfspace.operators.measures import MEASURE_PLACES
from halfspace.operators.skew import prepare_skew_join
from halfspace.operators.teams import TEAM_SEASON, filter_by_team
from halfspace.sources.scratch import materialize

# Number of pseudo-matches with zero xG difference, which shrink a team's strength towards 0 when its history is short.
_PRIOR_MATCHES = 4


def _build_team_histories(team_matches: DataFrame) -> DataFrame:
    """Build a ``history`` struct per team and round with the match count and total xG difference of earlier rounds.

    A match's two sides can be listed in different rounds, so a team also gets a row for its opponent's round.
    """
    team_rows = project(
        team_matches,
        *TEAM_SEASON,
        "round",
        units=to_fixed_point("xg_diff", MEASURE_PLACES),
    )
    opponent_rows = project(
        team_matches, "season_id", "round", team_name="opponent_name"
    )
    rounds = aggregate(
        union_all([team_rows, opponent_rows]),
        [*TEAM_SEASON, "round"],
        played="count(units)",
        units="sum(units)",
    )
    window = "OVER (PARTITION BY season_id, team_name ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    total_xg_diff = from_fixed_point(
        f"coalesce(sum(units) {window}, 0D)", MEASURE_PLACES
    )
    history = (
        f"struct(coalesce(sum(played) {window}, 0) AS played, {total_xg_diff} AS total)"
    )
    return project(rounds, *TEAM_SEASON, "round", history=history)


def predict_results(team_matches: DataFrame) -> DataFrame:
    """Return outcome probabilities and the gap in pre-match mean xG difference for each match with both team names."""
    columns = (
        *TEAM_SEASON,
        "round",
        "match_id",
        "team_side",
        "opponent_name",
        "match_result",
        "xg_diff",
    )
    team_rows = materialize(project(filter_by_team(team_matches), *columns))
    histories = prepare_skew_join(
        _build_team_histories(team_rows), *TEAM_SEASON, "round"
    )
    home = histories.withColumnRenamed("history", "home")
    away = histories.withColumnsRenamed(
        {"team_name": "opponent_name", "history": "away"}
    )
    matches = with_column_exprs(
        team_rows.filter("team_side = 'home' AND opponent_name IS NOT NULL")
        .join(home, [*TEAM_SEASON, "round"])
        .join(away, ["season_id", "opponent_name", "round"]),
        held_out=held_out("match_id"),
        xg_edge="home.total / greatest(home.played, 1) - away.total / greatest(away.played, 1)",
    )
    strength_gap = " - ".join(
        f"{side}.total / ({side}.played + {_PRIOR_MATCHES})"
        for side in ("home", "away")
    )
    label = "CASE match_result WHEN 'W' THEN 0 WHEN 'D' THEN 1 ELSE 2 END"
    model = fit_classifier(
        matches.filter("NOT held_out"), [clamp(strength_gap, -3, 3)], label, classes=3
    )
    return project(
        model.with_chances(matches),
        "match_id",
        "season_id",
        "round",
        "match_result",
        "held_out",
        "xg_edge",
        p_home="chances[0]",
        p_draw="chances[1]",
        p_away="chances[2]",
    )
