"""Player reports. Each covers all teams in one job; pass ``team`` or ``player`` to filter it."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, lit, lower

from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.functions.numeric import exact_round, exact_sum, round_half_away
from halfspace.operators.measures import MEASURE_PLACES
from halfspace.operators.ordering import add_row_numbers, top_k_per_group
from halfspace.operators.percentiles import SCOUTING_METRICS
from halfspace.operators.seasons import PLAYER_LABELS, PLAYER_POSITION
from halfspace.operators.teams import TEAM_SEASON, filter_by_team

# Only appearances longer than one half are ranked.
_LONG_APPEARANCE = "minutes_played > 45"
_PLAYER_COLUMNS = ("player_id", "player_name", "position")

RADAR_SLICES = {
    "pct_xt": "distribution",
    "pct_passes_vol": "distribution",
    "pct_pass_acc": "distribution",
    "pct_shots": "attack",
    "pct_xg": "attack",
    "pct_sav_quality": "attack",
}

_SQUAD_COLUMNS = """
    total_minutes line_by_name line_by_minutes matches_played matches_started sub_appearances
    passes_p90 pass_accuracy_pct prog_passes_p90 key_passes_p90 recoveries_p90
    xt_p90 xt_turnover_risk_p90 risk_reward_ratio shots_p90 xg_p90 goals_total
""".split()

_SCOUTING_COLUMNS = """
    total_minutes line_no pct_xt pct_prog_passes pct_key_passes pct_dribbles pct_pass_acc pct_decision_making
    pct_recoveries pct_tackles_won pct_xg pct_sav_quality
""".split()


def picked_teams(
    rows: DataFrame, round_number: int | None, team_patterns: Collection[str] | None
) -> DataFrame:
    """Filter by round and by team names containing any pattern (case-insensitive). ``None`` disables that filter."""
    if round_number is not None:
        rows = rows.filter(col("round") == round_number)
    if team_patterns is not None:
        name_conditions = (
            lower("team_name").contains(pattern.lower()) for pattern in team_patterns
        )
        rows = rows.filter(reduce(or_, name_conditions, lit(False)))
    return rows


def match_comparison(
    player_matches: DataFrame, round_number: int, team_patterns: Collection[str]
) -> DataFrame:
    """Aggregate match statistics for each team selected by :func:`picked_teams`."""
    count_columns = (
        "passes_completed",
        "progressive_passes",
        "recoveries",
        "interceptions",
        "tackles_won",
    )
    value_columns = ("xg_total", "xgot_total", "xt_total", "xt_passes", "xt_carries")
    return aggregate(
        picked_teams(player_matches, round_number, team_patterns),
        [*TEAM_SEASON, "team_side"],
        goals="sum(goals_total)",
        shots="sum(shots_total)",
        **{name: f"sum({name})" for name in count_columns},
        **{
            name.removesuffix("_total"): exact_sum(name, MEASURE_PLACES, 2)
            for name in value_columns
        },
    )


def multi_position_players(
    season_totals: DataFrame, team: str | None = None
) -> DataFrame:
    """List positions for player names with over two rows per team and season: at least two positions plus 'TOTAL'."""
    group_keys = [*TEAM_SEASON, "player_name"]
    repeated_position = (
        "struct(position, position || repeat(', ' || position, records - 1) AS text)"
    )
    players = aggregate(
        aggregate(
            filter_by_team(season_totals, team),
            [*group_keys, "position"],
            records="count(*)",
        ),
        group_keys,
        total_records="sum(records)",
        positions_logged=f"array_join(sort_array(collect_list({repeated_position})).text, ', ')",
    )
    return players.filter("total_records > 2")


def top_finishers(
    finishing_profiles: DataFrame, min_shots: int = 3, k: int = 5
) -> DataFrame:
    """Return the top ``k`` players per season by goals minus expected goals."""
    shooters = with_column_exprs(
        finishing_profiles.filter(col("shots_total") >= min_shots),
        xg=round_half_away("xg_total", 2),
        fin_skill=round_half_away("finishing_skill_total", 2),
        sav_shot=round_half_away("sav_per_shot", 3),
    )
    top_players = top_k_per_group(
        shooters, ["season_id"], [desc("fin_skill"), "player_id"], k
    )
    metric_columns = (
        "total_minutes",
        "goals_total",
        "xg",
        "fin_skill",
        "sav_shot",
        "goals_p90",
        "xg_p90",
    )
    return project(top_players, "season_id", "place", *_PLAYER_COLUMNS, *metric_columns)


def top_xt_players(xt_profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` players per season by adjusted xT per 90 minutes, broken down by phase of play."""
    top_players = top_k_per_group(
        xt_profiles, ["season_id"], [desc("xt_p90"), "player_id"], k
    )
    metric_columns = (
        "total_minutes",
        "xt_p90",
        "xt_pass_p90",
        "xt_carry_p90",
        "xt_dribble_p90",
        "xt_defensive_p90",
    )
    return project(top_players, "season_id", "place", *_PLAYER_COLUMNS, *metric_columns)


def top_defensive_games(
    player_matches: DataFrame, team: str | None = None, k: int = 5
) -> DataFrame:
    """Return the top ``k`` appearances over 45 minutes per team and season, by clearances and then recoveries."""
    order = [desc("clearances"), desc("recoveries"), "match_id", "player_id"]
    top_appearances = top_k_per_group(
        filter_by_team(player_matches, team).filter(_LONG_APPEARANCE),
        TEAM_SEASON,
        order,
        k,
    )
    metric_columns = (
        "minutes_played",
        "recoveries",
        "interceptions",
        "tackles_won",
        "clearances",
        "progressive_passes",
    )
    return project(
        top_appearances,
        *TEAM_SEASON,
        "place",
        "match_id",
        *_PLAYER_COLUMNS,
        *metric_columns,
    )


def top_match_players(player_matches: DataFrame, k: int = 10) -> DataFrame:
    """Return each match's top ``k`` players by total xT, among those who played over 45 minutes."""
    return project(
        top_k_per_group(
            player_matches.filter(_LONG_APPEARANCE),
            ["match_id"],
            [desc("xt_total"), "player_id"],
            k,
        ),
        "match_id",
        "place",
        "player_id",
        "team_name",
        "player_name",
        "position",
        "minutes_played",
        f"{exact_round('xt_total', MEASURE_PLACES, 3)} AS xt",
        "progressive_passes",
        "key_passes",
        "shots_total",
        f"{round_half_away('xg_total', 2)} AS xg",
        "goals_total",
        "recoveries",
        "tackles_won",
    )


def _select_report_columns(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Prune to a report's columns ahead of row numbering, which materializes the rows."""
    return project(
        rows, *PLAYER_LABELS, *(name for name in columns if name in rows.columns)
    )


def squad_report(player_seasons: DataFrame, team: str | None = None) -> DataFrame:
    """Number each team's season rows by name and by minutes. Transferred players appear under their latest team."""
    by_name = [asc_nulls_last("player_name"), desc_nulls_last("position"), "player_id"]
    by_minutes = [
        desc_nulls_last("total_minutes"),
        "player_id",
        asc_nulls_last("position"),
    ]
    squads = add_row_numbers(
        _select_report_columns(filter_by_team(player_seasons, team), _SQUAD_COLUMNS),
        TEAM_SEASON,
        by_name,
        "line_by_name",
    )
    return project(
        add_row_numbers(squads, TEAM_SEASON, by_minutes, "line_by_minutes"),
        *PLAYER_LABELS,
        *_SQUAD_COLUMNS,
    )


def scouting_report(scouting: DataFrame, team: str | None = None) -> DataFrame:
    """Return ten percentiles for each team's scouted players, numbered by descending minutes played."""
    order = [desc("total_minutes"), "player_id", "position"]
    numbered = add_row_numbers(
        _select_report_columns(filter_by_team(scouting, team), _SCOUTING_COLUMNS),
        TEAM_SEASON,
        order,
        "line_no",
    )
    return project(numbered, *PLAYER_LABELS, *_SCOUTING_COLUMNS)


def radar_values(scouting: DataFrame, player: str | None = None) -> DataFrame:
    """Return six integer radar chart values per scouted player. Shot quality is 0 for players without shots."""
    players = (
        scouting if player is None else scouting.filter(col("player_name") == player)
    )
    slices = ", ".join(
        f"named_struct('slice_no', {slice_no}, 'metric', '{metric}', 'area', '{area}', 'slice_value', int({metric}))"
        for slice_no, (metric, area) in enumerate(RADAR_SLICES.items(), start=1)
    )
    zero_filled = with_column_exprs(
        players, pct_sav_quality="coalesce(pct_sav_quality, 0D)"
    )
    return project(
        zero_filled, *PLAYER_LABELS, "total_minutes", f"inline(array({slices}))"
    )


def diff_scouting_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows that 'entered', 'left' or 'changed' between two scouting tables, with selected before/after values.

    Changes elsewhere in a cohort can shift a player's percentiles even if the player has not played.
    """
    row_struct = f"struct({', '.join(before.columns)})"
    old = project(before, *PLAYER_POSITION, before=row_struct)
    new = project(after, *PLAYER_POSITION, after=row_struct)
    metric_columns = ("total_minutes", "pct_xt", "pct_xg")
    changed_count = " + ".join(
        f"int(NOT before.{name} <=> after.{name})" for name in SCOUTING_METRICS
    )
    return project(
        old.join(new, PLAYER_POSITION, "full").filter("NOT before <=> after"),
        *PLAYER_POSITION,
        change_type="CASE WHEN before IS NULL THEN 'entered' WHEN after IS NULL THEN 'left' ELSE 'changed' END",
        **{
            f"{name}_{side}": f"{side}.{name}"
            for name in metric_columns
            for side in ("before", "after")
        },
        percentiles_changed=f"if(before IS NULL OR after IS NULL, NULL, {changed_count})",
    )
