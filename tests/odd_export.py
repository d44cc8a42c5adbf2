"""Add duplicates, nulls and edge-case rows to an export. All added rows are synthetic test data."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from halfspace.sources.export import EXPORTED_TABLES
from tests.rows import (
    NOON,
    make_action,
    make_arrow_table,
    make_events_body,
    make_calendar_row,
    make_calendar_body,
    make_lineup_row,
    make_response,
    make_shot,
    make_shots_body,
    make_lineups_body,
)

NON_NULL_COLUMNS = {
    "raw_calendar": {"round", "season_id"},
    "raw_lineups": {"match_id", "round", "team_side", "player_id", "is_starter"},
    "raw_events": {"match_id", "player_id", "event_category"},
    "raw_shots": {"match_id"},
}

EDGE_CASE_FILE_NAMES = (
    "events/match_0000000000000000000001_player_007.empty",
    "events/match_1_player_9223372036854775807.parquet",
    "events/match_1_player_9223372036854775808.parquet",
    "events/match_1_player_8.parquet\n",
    "events/match_١_player_8.parquet",
    "shots/match_2.parquet",
    "shots/match_3_shots.empty",
)

EDGE_CASE_CATEGORIES = {
    "a.b": [{}],
    'it\'s "x"/~': [{"deep": {"er": {"still": [1, {}]}}}],
    "n": {"x": [{}]},
}

EDGE_CASE_ROWS = {
    "raw_calendar": [
        *(make_calendar_row(n, round=n, home_team="ROVERS é") for n in (1, 2, 3)),
        make_calendar_row(4, round=3, home_team="Blues", start_timestamp=None),
        make_calendar_row(5, round=4, status=None),
        make_calendar_row(-5, round=0, home_team=None, away_team="😀"),
        make_calendar_row(7, round=-1, season_id=2, home_team="", away_team="￿"),
    ],
    "raw_lineups": [
        *(
            make_lineup_row(
                n,
                match_id=match_id,
                round=match_id,
                team_side=side,
                player_position=position,
            )
            for match_id in (1, 2, 3, 4, -5, 7)
            for n, (side, position) in enumerate(
                [("home", "TOTAL"), ("home", None), ("away", "F"), ("neutral", "F")]
            )
        ),
        make_lineup_row(7),
        make_lineup_row(8, minutes_played=-90, player_name=None),
        make_lineup_row(9, minutes_played=None, player_name=None, player_position=""),
    ],
    "raw_events": [
        make_action(origin=(-1e17, 1e17), destination=(1e17, -0.0001)),
        make_action(origin=(100, 100), destination=(0, 0), player_id=2),
        make_action("passes", "dribble", None, player_id=2),
        make_action("passes", "ball-carry", False, destination=(90, 50), player_id=3),
        make_action("defensive", "ball-carry", destination=(None, 50), player_id=0),
        make_action("", None, match_id=-5),
        make_action(match_id=999),
    ],
    "raw_shots": [
        make_shot("goal", 1.5),
        make_shot("goal", -0.5, id=2, is_home=False, player_id=2),
        make_shot("save", 0.00005, id=3, xgot=0.1, match_id=2),
        make_shot("save", 0.1235, id=4, xgot=0.00145, match_id=2),
        make_shot("miss", id=5, goal_type="own", match_id=3),
        make_shot(
            None,
            id=6,
            player_id=None,
            match_id=-5,
            player_coordinates_x=1e9,
            situation="it's odd",
        ),
        {"match_id": 998},
    ],
    "stored_files": [
        {"file_path": name, "size_bytes": 1, "modified_at": NOON}
        for name in EDGE_CASE_FILE_NAMES
    ],
    "api_responses": [
        make_response(1, "calendar", make_calendar_body(5, 6, None, 6), round=4),
        make_response(2, "lineups", make_lineups_body(None), match_id=5),
        make_response(
            3, "lineups", make_lineups_body(1, 2, 2, 3, 4), hour=1, match_id=5
        ),
        make_response(4, "events", EDGE_CASE_CATEGORIES, match_id=5),
        make_response(
            5, "events", '{"passes": [{}]} and more', match_id=5, player_id=2
        ),
        make_response(
            6, "events", '{"passes": [{}]}, {"passes": [{}]}', match_id=5, player_id=3
        ),
        make_response(
            7,
            "events",
            ' \n{"passes": [{"Outcome": true}]}\r\n',
            match_id=5,
            player_id=4,
        ),
        make_response(8, "events", "{'passes': [{}]}", match_id=5, player_id=2),
        make_response(9, "events", make_events_body(), player_id=None),
        make_response(10, "Events", make_events_body()),
        make_response(
            11,
            "shots",
            make_shots_body(8, 8, slug="x", videoSlug="é", empty={}, none=None),
            match_id=5,
            player_id=1,
        ),
        make_response(12, "events", make_events_body(), player_id=7),
    ],
}


def _make_corrupted_copies(
    table: pa.Table, non_null_columns: set[str], rng: np.random.Generator
) -> pa.Table:
    copies = table.take(rng.integers(table.num_rows, size=table.num_rows // 20))
    for index, name in enumerate(copies.column_names):
        if name not in non_null_columns:
            copies = copies.set_column(
                index,
                name,
                pc.if_else(rng.random(copies.num_rows) < 0.2, None, copies[name]),
            )
    return copies


def write_edge_case_export(source_dir: Path, target_dir: Path) -> None:
    rng = np.random.default_rng(0)
    for name, schema in EXPORTED_TABLES.items():
        edge_cases = make_arrow_table(schema, EDGE_CASE_ROWS[name])
        table = pq.read_table(source_dir / f"{name}.parquet").cast(edge_cases.schema)
        corrupted_copies = (
            [_make_corrupted_copies(table, NON_NULL_COLUMNS[name], rng)]
            if name in NON_NULL_COLUMNS
            else []
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases, *corrupted_copies]),
            target_dir / f"{name}.parquet",
        )
