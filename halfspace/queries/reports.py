"""Reports for coaches and scouts."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfspace.operators import careers, reports, shots, teams
from halfspace.queries.tables import Tables


def match_comparison(
    spark: SparkSession,
    folder: str,
    round_number: int = 3,
    team_patterns: Collection[str] = ("athletic", "rovers"),
) -> DataFrame:
    """Compare the teams whose names match ``team_patterns`` in the given round."""
    team_filter = partial(
        reports.picked_teams, round_number=round_number, team_patterns=team_patterns
    )
    return reports.match_comparison(
        Tables(spark, folder).player_matches_of(team_filter),
        round_number,
        team_patterns,
    )


def multi_position_players(
    spark: SparkSession, folder: str, team: str | None = None
) -> DataFrame:
    """Return each team's players who were listed in more than one position."""
    return reports.multi_position_players(Tables(spark, folder).player_seasons, team)


def top_finishers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` players per season by goals above expected goals (xG)."""
    return reports.top_finishers(Tables(spark, folder).finishing_profiles, k=k)


def top_defensive_games(
    spark: SparkSession, folder: str, team: str | None = None, k: int = 5
) -> DataFrame:
    """Return the top ``k`` appearances per team and season by number of defensive actions."""
    return reports.top_defensive_games(Tables(spark, folder).player_matches, team, k)


def top_match_players(
    spark: SparkSession,
    folder: str,
    k: int = 10,
    round_number: int | None = None,
    team_patterns: Collection[str] | None = None,
) -> DataFrame:
    """Return the top ``k`` players per match by expected threat (xT), optionally filtered by round and team name."""
    filtered_df = reports.picked_teams(
        Tables(spark, folder).player_matches, round_number, team_patterns
    )
    return reports.top_match_players(filtered_df, k)


def top_xt_players(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` players per season by adjusted xT per 90 minutes."""
    return reports.top_xt_players(Tables(spark, folder).xt_profiles, k)


def team_match_log(
    spark: SparkSession, folder: str, team: str | None = None
) -> DataFrame:
    """Return the match log for each team and season."""
    return teams.team_match_log(Tables(spark, folder).team_matches, team)


def squad_report(
    spark: SparkSession, folder: str, team: str | None = None
) -> DataFrame:
    """Report each squad's playing time, passing, risk and shooting metrics by player and position."""
    return reports.squad_report(Tables(spark, folder).player_seasons, team)


def scouting_report(
    spark: SparkSession, folder: str, team: str | None = None
) -> DataFrame:
    """Return ten percentiles for each team's players, sorted by descending playing time."""
    return reports.scouting_report(Tables(spark, folder).scouting, team)


def radar_values(
    spark: SparkSession, folder: str, player: str | None = None
) -> DataFrame:
    """Return the six radar chart percentiles for each scouting-eligible player."""
    return reports.radar_values(Tables(spark, folder).scouting, player)


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's standings with points, xG and xT."""
    return teams.league_table(Tables(spark, folder).team_matches)


def team_rolling_form(spark: SparkSession, folder: str, span: int = 5) -> DataFrame:
    """Compute each team's form after every match over a rolling window of ``span`` matches."""
    return teams.rolling_form(Tables(spark, folder).team_matches, span)


def team_zone_threat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each team's xT and turnover risk by pitch zone."""
    catalog = Tables(spark, folder)
    return teams.zone_threat_map(catalog.valued_events, catalog.lineups)


def shot_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's running score and cumulative xG by minute."""
    return shots.shot_timeline(Tables(spark, folder).shots)


def player_club_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Split each player's career into continuous club spells, with the xT rate for each spell."""
    catalog = Tables(spark, folder)
    return careers.club_spells(catalog.player_matches, catalog.calendar)


def player_career_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each player's career actions: volume, xT, typical pitch location and pass length."""
    return careers.career_profiles(Tables(spark, folder).valued_events)
