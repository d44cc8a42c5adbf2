"""Select fetched lineups for storage, deduplicate them and enrich them with calendar data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from halfspace import schemas
from halfspace.frames import with_column_exprs, project
from halfspace.operators.ordering import first_per_group
from halfspace.operators.responses import (
    FETCH_ORDER,
    LINEUPS,
    LISTED_PLAYERS,
    items,
    lineup_rows,
    with_parsed_documents,
)
from halfspace.sources.scope import RangePartitioning, CopartitionedJoin

APPEARANCE_KEY = ["match_id", "player_id"]

LINEUP_COLUMNS = (
    "season_id",
    "round",
    "match_id",
    "team_name",
    "team_side",
    "player_id",
    "player_name",
    "position",
    "is_starter",
    "minutes_played",
)

_MATCH_TEAM_COLUMNS = ("match_id", "season_id", "home_team", "away_team")
_ROW_PRECEDENCE = (
    "round",
    "minutes_played",
    "team_side",
    "player_position",
    "player_name",
    "is_starter",
)


def new_lineups(responses: DataFrame, pending_matches: DataFrame) -> DataFrame:
    """Extract lineup rows from each pending match's earliest response that lists any players.

    The round is taken from ``pending_matches``.
    """
    documents = with_parsed_documents(responses.filter(LINEUPS.is_request)).filter(
        f"array_size({LISTED_PLAYERS}) > 0"
    )
    earliest = first_per_group(documents, ["match_id"], FETCH_ORDER)
    matched = earliest.drop("round").join(
        project(pending_matches, "match_id", "round"), "match_id"
    )
    return project(
        lineup_rows(items(matched, LINEUPS), "round"),
        *schemas.LINEUPS.names,
        "response_id",
    )


def _resolve_team_name(lineups_with_teams: DataFrame, *extra_columns: str) -> DataFrame:
    resolved = with_column_exprs(
        lineups_with_teams,
        team_name="CASE team_side WHEN 'home' THEN home_team WHEN 'away' THEN away_team ELSE 'unknown' END",
        position="player_position",
    )
    return project(resolved, *LINEUP_COLUMNS, *extra_columns)


def with_teams(raw_lineups: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the season and team name to each lineup row, dropping rows whose match is not in the calendar."""
    return _resolve_team_name(
        project(raw_lineups, *schemas.LINEUPS.names).join(
            project(calendar, *_MATCH_TEAM_COLUMNS), "match_id"
        )
    )


def clean_lineups(
    raw_lineups: DataFrame,
    calendar: DataFrame,
    partitioning: RangePartitioning | None = None,
) -> DataFrame:
    """Deduplicate to one row per player and known match, preferring the highest round and then the most minutes.

    If the target table's ``partitioning`` is given, rows are shuffled only once and a ``_range`` column is added.
    """
    order_by = [desc_nulls_last(name) for name in _ROW_PRECEDENCE]
    if partitioning is None:
        return with_teams(
            first_per_group(raw_lineups, APPEARANCE_KEY, order_by), calendar
        )
    copartitioned = CopartitionedJoin(raw_lineups, partitioning, APPEARANCE_KEY)
    deduplicated = first_per_group(
        copartitioned.place(project(raw_lineups, *schemas.LINEUPS.names)),
        copartitioned.key,
        order_by,
    )
    return _resolve_team_name(
        copartitioned.join(
            deduplicated, project(calendar, *_MATCH_TEAM_COLUMNS), "inner"
        ),
        "_range",
    )
