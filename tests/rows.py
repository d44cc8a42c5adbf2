"""Synthetic row factories for the collector's tables. Tests override only the values they care about."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict] | list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns, sorted ascending with nulls last, as tuples (or scalars for a single column)."""
    rows = sorted(
        map(tuple, df.selectExpr(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_calendar_row(match_id: int | None = 1, **overrides: object) -> dict:
    schedule_fields = {"season_id": 1, "round": 1, "start_timestamp": 1000}
    return {
        "match_id": match_id,
        "home_team": "Reds",
        "away_team": "Blues",
        "status": "Ended",
        **schedule_fields,
    } | overrides


def make_lineup_row(player_id: int = 1, **overrides: object) -> dict:
    player_fields = {
        "player_id": player_id,
        "player_name": f"Player {player_id}",
        "player_position": "M",
    }
    return {
        "match_id": 1,
        "round": 1,
        "team_side": "home",
        **player_fields,
        "is_starter": True,
        "minutes_played": 90,
    } | overrides


def make_action(
    category: str = "passes",
    kind: str | None = "pass",
    outcome: bool | None = True,
    origin: tuple = (50, 50),
    destination: tuple = (None, None),
    **overrides: object,
) -> dict:
    return {
        "match_id": 1,
        "player_id": 1,
        "event_category": category,
        "event_action_type": kind,
        "outcome": outcome,
        **dict(
            zip(("player_coordinates_x", "player_coordinates_y"), origin, strict=True)
        ),
        **dict(
            zip(
                ("pass_end_coordinates_x", "pass_end_coordinates_y"),
                destination,
                strict=True,
            )
        ),
    } | overrides


def make_shot(
    shot_type: str | None = "miss", xg: float | None = 0.1, **overrides: object
) -> dict:
    location_and_time = {
        "player_coordinates_x": 10,
        "player_coordinates_y": 50,
        "time_minute": 10,
    }
    return {
        "id": 1,
        "match_id": 1,
        "player_id": 1,
        "is_home": True,
        "shot_type": shot_type,
        "xg": xg,
        **location_and_time,
    } | overrides


def make_response(
    response_id: int,
    kind: str,
    body: dict | str | None,
    hour: float = 0,
    **overrides: object,
) -> dict:
    """Build an HTTP 200 response row for round 1, match 1 or player 1, fetched ``hour`` hours after ``NOON``."""
    request_params = {
        "round": 1 if kind == "calendar" else None,
        "match_id": None if kind == "calendar" else 1,
        "player_id": 1 if kind == "events" else None,
    }
    return {
        "response_id": response_id,
        "kind": kind,
        "season_id": 1,
        **request_params,
        "fetched_at": NOON + timedelta(hours=hour),
        "status_code": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | overrides


def make_calendar_body(
    *match_ids: int | None,
    status: str | None = "Ended",
    start: int | None = 1000,
    home: str = "Reds",
) -> dict:
    teams = {"homeTeam": {"name": home}, "awayTeam": {"name": "Blues"}}
    return {
        "events": [
            {
                "id": match_id,
                **teams,
                "status": {"description": status},
                "startTimestamp": start,
            }
            for match_id in match_ids
        ]
    }


def make_lineups_body(*player_ids: int | None, minutes: int = 90) -> dict:
    players = [
        {
            "player": {"id": player_id},
            "position": "M",
            "statistics": {"minutesPlayed": minutes},
        }
        for player_id in player_ids
    ]
    return {"home": {"players": players}}


def make_events_body(passes: int = 1, **fields: object) -> dict:
    coordinates = {
        "playerCoordinates": {"x": 50, "y": 50},
        "passEndCoordinates": {"x": 90, "y": 50},
    }
    return {
        "passes": [
            {"eventActionType": "pass", "outcome": True, **coordinates, **fields}
        ]
        * passes
    }


def make_shots_body(*shot_ids: int, **fields: object) -> dict:
    return {
        "shotmap": [
            {
                "id": shot_id,
                "player": {"id": 1},
                "shotType": "goal",
                "xg": 0.25,
                **fields,
            }
            for shot_id in shot_ids
        ]
    }
