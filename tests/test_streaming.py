"""Test streaming jobs with late data, duplicates and crashes.

Each ``deliver`` call restarts the query and processes its rows as a separate micro-batch.
"""

import uuid
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from halfspace import schemas
from halfspace.sources.table import Table
from halfspace.streaming import landing, monitoring, totals
from halfspace.streaming.runner import LiveTable, read_parquet_stream
from tests.measuring import shuffled_rows
from tests.rows import (
    NOON,
    make_action,
    make_arrow_table,
    make_events_body,
    make_df,
    make_calendar_row,
    make_calendar_body,
    make_response,
    make_shot,
    make_lineups_body,
    values,
)
from tests.stopping import SimulatedCrashError, stopping_after

NOON_SECONDS = int(NOON.timestamp())


@pytest.fixture
def live(spark, tmp_path):
    return LiveTable(spark, tmp_path / "live")


@pytest.fixture
def deliver(spark, tmp_path, live):
    """Return a helper that writes rows to one source Parquet file and runs a job on all available input."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run_batch(job, schema, rows, *inputs):
        if rows:
            pq.write_table(
                make_arrow_table(schema, rows),
                source_dir / f"{uuid.uuid4().hex}.parquet",
            )
        job(
            read_parquet_stream(spark, source_dir, schema), *inputs, live
        ).awaitTermination()

    return run_batch


def test_late_arriving_earlier_response_replaces_actions(live, deliver):
    def ingest_and_read_events(*rows):
        deliver(landing.stream_events, schemas.RESPONSES, list(rows))
        return values(landing.read_landed_events(live), "player_id", "response_id")

    assert ingest_and_read_events() == []
    first_response = make_response(1, "events", make_events_body(2))
    other_responses = [
        make_response(n, "events", make_events_body(), player_id=n) for n in (2, 3)
    ]
    assert ingest_and_read_events(first_response, *other_responses) == [
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert ingest_and_read_events(
        first_response,
        make_response(4, "events", make_events_body(5), hour=1),
        make_response(5, "events", '{"passes": [', hour=-900),
        make_response(6, "events", None, hour=-900, player_id=2, status_code=404),
        make_response(7, "events", make_events_body(), hour=-900, player_id=3),
    ) == [(1, 1), (1, 1), (3, 7)]


def test_stale_calendar_response_does_not_overwrite_newer_rows(spark, live, deliver):
    calendar = make_df(
        spark,
        schemas.CALENDAR,
        [
            make_calendar_row(1, status="Not started"),
            make_calendar_row(2, status="Canceled"),
        ],
    )
    for response in (
        make_response(1, "calendar", make_calendar_body(1)),
        make_response(
            2, "calendar", make_calendar_body(1, 3, status="Postponed"), hour=-900
        ),
    ):
        deliver(landing.stream_calendar, schemas.RESPONSES, [response], calendar)
    assert values(live.table.read(), "match_id", "status", "response_id") == [
        (1, "Ended", 1),
        (2, "Canceled", None),
        (3, "Postponed", 2),
    ]


def test_totals_count_batch_exactly_once_after_crash(spark, live, deliver):
    calendar = make_df(spark, schemas.CALENDAR, [make_calendar_row()])
    forward_pass = make_action(destination=(90, 50))
    deliver(
        totals.stream_player_threat,
        schemas.EVENTS,
        [forward_pass, make_action(match_id=2, outcome=None)],
        calendar,
    )
    with pytest.raises(StreamingQueryException), stopping_after(0):
        deliver(totals.stream_player_threat, schemas.EVENTS, [forward_pass], calendar)
    assert values(live.table.read(), "actions") == [1, 1]
    deliver(totals.stream_player_threat, schemas.EVENTS, [], calendar)
    assert values(
        live.table.read(), "season_id", "actions", "xt_total", "xt_turnover_risk"
    ) == [
        (1, 2, 0.18476, 0),
        (None, 1, 0, 0.01948),
    ]


def test_scoreboard_deduplicates_shots_and_credits_own_goals(live, deliver):
    goal = make_shot("goal", 0.1)
    deliver(totals.stream_scoreboard, schemas.SHOTS, [goal, make_shot("goal", id=None)])
    deliver(
        totals.stream_scoreboard,
        schemas.SHOTS,
        [goal, make_shot("goal", 0.2), make_shot("goal", id=2, goal_type="own")],
    )
    assert values(
        live.table.read(),
        "home_goals",
        "away_goals",
        "home_shots",
        "away_shots",
        "home_xg",
    ) == [(2, 1, 2, 0, 0.3)]


def test_match_is_ready_when_all_requests_complete(live, deliver):
    def ingest_and_get_readiness(*rows):
        deliver(monitoring.stream_match_readiness, schemas.RESPONSES, list(rows))
        ready_hour_expr = f"(unix_seconds(ready_at) - {NOON_SECONDS}) / 3600"
        return values(
            live.table.read(),
            "expected_players",
            "settled_players",
            "shots_settled",
            ready_hour_expr,
        )

    assert (
        ingest_and_get_readiness(
            make_response(1, "events", make_events_body(), hour=3),
            make_response(2, "shots", None, status_code=404),
        )
        == []
    )
    assert ingest_and_get_readiness(
        make_response(3, "lineups", make_lineups_body(1, 2, 2), hour=1)
    ) == [(2, 1, True, None)]
    assert ingest_and_get_readiness(
        make_response(4, "lineups", make_lineups_body(1)),
        make_response(5, "events", {}, hour=2),
    ) == [(1, 1, True, 2)]


def test_fetch_health_deduplicates_responses_and_groups_by_utc_hour(live, deliver):
    throttled = make_response(1, "shots", None, hour=0.9, status_code=429)
    deliver(
        monitoring.stream_fetch_health,
        schemas.RESPONSES,
        [throttled, make_response(2, "shots", {}, hour=900)],
    )
    deliver(
        monitoring.stream_fetch_health,
        schemas.RESPONSES,
        [throttled, make_response(3, "shots", None, status_code=None)],
    )
    hourly_metrics = values(
        live.table.read(),
        "unix_seconds(hour_start)",
        "responses",
        "retry",
        "throttled",
        "connection_errors",
    )
    assert hourly_metrics == [
        (NOON_SECONDS, 2, 2, 1, 1),
        (NOON_SECONDS + 900 * 3600, 1, 0, 0, 0),
    ]


def test_stream_keeps_running_with_trigger_interval(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    live = LiveTable(spark, tmp_path / "live", interval="100 milliseconds")
    source_dir.mkdir()
    query = totals.stream_scoreboard(
        read_parquet_stream(spark, source_dir, schemas.SHOTS), live
    )
    try:
        for goals in (1, 2):
            pq.write_table(
                make_arrow_table(schemas.SHOTS, [make_shot("goal", id=goals)]),
                tmp_path / "draft",
            )
            (tmp_path / "draft").rename(source_dir / f"{goals}.parquet")
            query.processAllAvailable()
            assert values(live.table.read(), "home_goals") == [goals]
    finally:
        query.stop()


def test_totals_count_batch_exactly_once_after_lost_checkpoint_commit(
    spark, tmp_path, live, deliver
):
    calendar = make_df(spark, schemas.CALENDAR, [make_calendar_row()])
    original_upsert = Table.upsert

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise SimulatedCrashError

    with pytest.raises(StreamingQueryException), mock.patch.object(
        Table, "upsert", upsert_then_crash
    ):
        deliver(totals.stream_player_threat, schemas.EVENTS, [make_action()], calendar)
    deliver(totals.stream_player_threat, schemas.EVENTS, [], calendar)
    assert values(live.table.read(), "actions") == [1]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("job", ["threat", "scoreboard", "health"])
def test_duplicate_rows_are_aggregated_before_shuffle(spark, live, deliver, job):
    calendar = make_df(spark, schemas.CALENDAR, [make_calendar_row()])
    start_stream, schema, row, *inputs = {
        "threat": (
            totals.stream_player_threat,
            schemas.EVENTS,
            make_action(),
            calendar,
        ),
        "scoreboard": (totals.stream_scoreboard, schemas.SHOTS, make_shot()),
        "health": (
            monitoring.stream_fetch_health,
            schemas.RESPONSES,
            make_response(1, "shots", None),
        ),
    }[job]
    with shuffled_rows(spark) as rows_per_stage:
        deliver(start_stream, schema, [row] * 20_000, *inputs)
    assert live.table.read().count() == 1
    assert 0 < max(rows_per_stage) < 100
