"""Test calendar scan resume points, stop conditions and pending request detection."""

from halfspace import schemas
from halfspace.operators.calendar import (
    accepted_rounds,
    backfill_matches,
    resume_rounds,
    upsert_calendar,
)
from halfspace.operators.ledger import ledger_from_files, pending_player_events
from tests.rows import (
    NOON,
    make_df,
    make_calendar_row,
    make_calendar_body,
    make_lineup_row,
    make_response,
    values,
)

NOW = int(NOON.timestamp())


def test_season_resumes_at_earliest_unfinished_round(spark):
    calendar_rows = [
        make_calendar_row(1),
        make_calendar_row(2, season_id=2, round=3, status="Postponed"),
        make_calendar_row(3, season_id=2, round=9, status=None),
    ]
    responses = make_df(
        spark, schemas.RESPONSES, [make_response(1, "shots", None, season_id=3)]
    )
    resume_points = resume_rounds(
        make_df(spark, schemas.CALENDAR, calendar_rows), responses
    )
    assert values(resume_points, "season_id", "resume_round", "pending_rows") == [
        (1, None, 0),
        (2, 3, 2),
        (3, 1, 0),
    ]


def test_scan_stops_before_invalid_page_and_after_future_round(spark):
    played = make_calendar_body(1)
    future = make_calendar_body(1, status="Not started", start=NOW + 1)
    bodies_by_season = {
        1: [future, future, future],
        2: [
            played,
            make_calendar_body(1, status="Not started", start=NOW),
            make_calendar_body(None, status="Not started", start=None),
            played,
        ],
        3: [played, make_calendar_body(), played],
        4: [played, None, played],
        5: [None, played],
        6: [played, played],
    }
    responses = [
        make_response(
            10 * season_id + round_no,
            "calendar",
            body,
            season_id=season_id,
            round=round_no,
        )
        for season_id, bodies in bodies_by_season.items()
        for round_no, body in enumerate(bodies, start=1)
        if body
    ]
    failed_refetch = make_response(
        99, "calendar", None, hour=1, season_id=6, round=2, status_code=500
    )
    accepted = accepted_rounds(
        make_df(spark, schemas.CALENDAR, []),
        make_df(spark, schemas.RESPONSES, [*responses, failed_refetch]),
    )
    assert values(accepted, "response_id") == [11, 12, 21, 22, 23, 31, 41, 61]


def test_calendar_upsert_replaces_entire_row(spark):
    existing = make_df(
        spark,
        schemas.CALENDAR,
        [make_calendar_row(1), make_calendar_row(2), make_calendar_row(3)],
    )
    updates = make_df(
        spark,
        schemas.CALENDAR,
        [
            make_calendar_row(2),
            make_calendar_row(3, home_team=None),
            make_calendar_row(4),
        ],
    )
    merged = upsert_calendar(
        existing, updates.selectExpr("*", "now() AS fetched_at"), version=2
    )
    assert values(merged, "match_id", "home_team", "row_source", "changed_in") == [
        (1, "Reds", "kept", 1),
        (2, "Reds", "replaced", 1),
        (3, None, "replaced", 2),
        (4, "Reds", "inserted", 2),
    ]


def test_backfill_stops_at_first_round_without_ended_match(spark):
    calendar = make_df(
        spark,
        schemas.CALENDAR,
        [make_calendar_row(n, round=n) for n in (1, 2, 4)]
        + [make_calendar_row(3, round=3, status="AET")],
    )
    assert values(backfill_matches(calendar), "match_id", "stop_round") == [
        (1, 3),
        (2, 3),
    ]
    assert values(
        backfill_matches(calendar, first_round=4), "match_id", "stop_round"
    ) == [(4, 5)]


def test_ledger_is_built_from_file_names(spark):
    paths = (
        "events/match_1_player_02.empty",
        "shots/match_3_shots.parquet",
        "shots/match_3.empty",
        "shots/match_x.empty",
    )
    files = make_df(spark, schemas.STORED_FILES, [(path, 5, NOON) for path in paths])
    assert values(
        ledger_from_files(files), "kind", "match_id", "player_id", "state", "size_bytes"
    ) == [
        ("events", 1, 2, "empty", 5),
        ("shots", 3, None, "loaded", 10),
    ]


def test_retryable_request_remains_pending(spark):
    lineups = make_df(
        spark,
        schemas.LINEUPS,
        [
            *(make_lineup_row(n) for n in (1, 2, 3, 4)),
            make_lineup_row(5, minutes_played=0),
        ],
    )
    entries = [
        ("events", 1, n, state, None)
        for n, state in enumerate(("loaded", "empty", "retry"), start=1)
    ]
    assert values(
        pending_player_events(lineups, make_df(spark, schemas.LEDGER, entries)),
        "player_id",
    ) == [3, 4]
