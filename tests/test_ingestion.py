"""Test ingestion and incremental refresh across multiple batches and simulated crashes."""

import json
import random

import pytest

from halfspace import schemas
from halfspace.operators.responses import EVENTS, SHOTS
from halfspace.plans.bronze import (
    BRONZE_TABLES,
    BatchIngestion,
    append_new_request_rows,
    fingerprint_batch,
    run_bronze,
)
from halfspace.plans.lake import Bronze, Gold
from halfspace.plans.refresh import rebuild_player_match, refresh_player_match
from halfspace.queries import gold, ingestion
from halfspace.queries.statements import load_statement
from halfspace.sources.table import Table
from tests.comparing import assert_same_rows, run_sql
from tests.measuring import shuffled_rows
from tests.rows import (
    make_events_body,
    make_df,
    make_calendar_body,
    make_response,
    make_shots_body,
    make_lineups_body,
    values,
)
from tests.stopping import SimulatedCrashError, stopping_after

UNPLAYED = {"status": "Not started", "start": None}

FIRST_BATCH = [
    make_response(1, "calendar", make_calendar_body(1, 2)),
    make_response(2, "calendar", make_calendar_body(3, **UNPLAYED), round=2),
    make_response(3, "calendar", make_calendar_body(4, **UNPLAYED), round=3),
    make_response(4, "lineups", make_lineups_body(1, 2, 3)),
    make_response(5, "lineups", make_lineups_body(9), hour=1),
    make_response(6, "lineups", make_lineups_body(1), match_id=2),
    make_response(7, "lineups", make_lineups_body(1), match_id=3),
    make_response(8, "events", None, status_code=500),
    make_response(9, "events", make_events_body(2), hour=1),
    make_response(10, "events", make_events_body(5), hour=2),
    make_response(11, "events", None, status_code=404, player_id=2),
    make_response(12, "events", make_events_body(), hour=1, player_id=2),
    make_response(13, "events", None, status_code=429, player_id=3),
    make_response(14, "shots", make_shots_body(1, 2)),
]

SECOND_BATCH = [
    make_response(20 + n, "events", make_events_body(3), hour=5, player_id=n)
    for n in (1, 2, 3)
]


def ingest_batch(spark, folder, batch):
    run_bronze(make_df(spark, schemas.RESPONSES, batch), folder)
    return Bronze(spark, folder)


def ledger(bronze):
    return values(bronze.ledger.read(), "kind", "player_id", "state")


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    return ingest_batch(spark, tmp_path_factory.mktemp("bronze"), FIRST_BATCH)


def test_initial_load_populates_bronze_tables(unbroken):
    assert values(unbroken.calendar.read(), "match_id") == [1, 2, 3]
    assert values(unbroken.lineups.read(), "match_id", "player_id") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 1),
    ]
    assert values(unbroken.events.read(), "response_id") == [9, 9]
    assert values(unbroken.shots.read(), "id") == [1, 2]
    assert ledger(unbroken) == [
        ("events", 1, "loaded"),
        ("events", 2, "empty"),
        ("events", 3, "retry"),
        ("shots", None, "loaded"),
    ]


def test_replaying_reordered_batch_writes_nothing(spark, unbroken):
    with stopping_after(0):
        ingest_batch(spark, unbroken.folder, FIRST_BATCH[::-1] * 2)


def test_different_batches_have_distinct_fingerprints(spark):
    batches = (FIRST_BATCH[:-1], FIRST_BATCH[1:], [])
    assert len(
        {
            fingerprint_batch(make_df(spark, schemas.RESPONSES, batch))
            for batch in batches
        }
    ) == len(batches)


def test_recovery_from_crash_at_each_write_matches_uninterrupted_run(
    spark, tmp_path, unbroken
):
    for max_writes in (0, 1, 1, 1, 1):
        with pytest.raises(SimulatedCrashError), stopping_after(max_writes):
            ingest_batch(spark, tmp_path, FIRST_BATCH)
    with stopping_after(1):
        recovered = ingest_batch(spark, tmp_path, FIRST_BATCH)
    for name in BRONZE_TABLES:
        assert_same_rows(recovered.tables[name].read(), unbroken.tables[name].read())


def test_next_batch_repairs_ledger_after_crash(spark, tmp_path):
    with pytest.raises(SimulatedCrashError), stopping_after(3):
        ingest_batch(spark, tmp_path, FIRST_BATCH)
    assert ledger(Bronze(spark, tmp_path)) == []
    bronze = ingest_batch(spark, tmp_path, SECOND_BATCH)
    assert values(bronze.events.read(), "response_id") == [9, 9, 22, 22, 22, 23, 23, 23]
    assert ledger(bronze) == [("events", n, "loaded") for n in (1, 2, 3)]


def test_incremental_refresh_over_multiple_batches_matches_full_rebuild(
    spark, tmp_path
):
    bronze = ingest_batch(spark, tmp_path / "bronze", FIRST_BATCH)
    refreshed = Table(spark, tmp_path / "refreshed")
    rebuilt = Table(spark, tmp_path / "rebuilt")
    rebuild_player_match(bronze, refreshed)

    team_name_update = make_response(
        30, "calendar", make_calendar_body(2, home="Greens"), round=2
    )
    ingest_batch(spark, bronze.folder, [team_name_update])
    ingest_batch(spark, bronze.folder, SECOND_BATCH)
    assert [state for *_, state in ledger(bronze)] == [
        "loaded",
        "empty",
        "loaded",
        "loaded",
    ]
    assert values(refresh_player_match(bronze, refreshed), "match_id") == [1, 2]
    assert refresh_player_match(bronze, refreshed).isEmpty()

    rebuild_player_match(bronze, rebuilt)
    assert_same_rows(refreshed.read(), rebuilt.read())
    assert values(refreshed.read(), "team_name", "passes_total") == [
        ("Greens", 0),
        ("Reds", 0),
        ("Reds", 2),
        ("Reds", 3),
    ]


def test_incremental_refresh_writes_only_affected_matches(spark, tmp_path):
    bronze = ingest_batch(spark, tmp_path / "bronze", FIRST_BATCH)
    table = Gold(spark, tmp_path / "gold").player_match
    rebuild_player_match(bronze, table)
    BatchIngestion(
        make_df(
            spark,
            schemas.RESPONSES,
            [make_response(30, "calendar", make_calendar_body(2, home="X"), round=2)],
        ),
        bronze,
    ).calendar()
    refresh_player_match(bronze, table)
    assert values(table.read(), "match_id", "team_name") == [(1, "Reds")] * 3 + [
        (2, "X")
    ]
    assert table.unused_folders() == []


def test_out_of_order_batch_is_ingested_exactly_once_on_replay(spark, tmp_path):
    for batch in (SECOND_BATCH, FIRST_BATCH[:4], SECOND_BATCH, SECOND_BATCH[:1]):
        bronze = ingest_batch(spark, tmp_path, batch)
    assert values(bronze.events.read(), "player_id") == [1, 1, 1, 2, 2, 2, 3, 3, 3]
    assert ledger(bronze) == [("events", n, "loaded") for n in (1, 2, 3)]


def test_replaying_stale_calendar_page_does_not_overwrite_newer_data(spark, tmp_path):
    bronze = Bronze(spark, tmp_path)
    stale, latest = (
        make_response(
            n, "calendar", make_calendar_body(1, home=f"Name {n}", **UNPLAYED), hour=n
        )
        for n in (1, 2)
    )
    for response in (stale, latest, stale):
        BatchIngestion(make_df(spark, schemas.RESPONSES, [response]), bronze).calendar()
    assert values(bronze.calendar.read(), "home_team") == ["Name 2"]


def append_response_bodies(spark, table, feed, *bodies):
    """Append each response body as a separate batch with a unique match ID and return the table's contents."""
    for body in bodies:
        response = make_response(
            table.version, feed.kind, body, match_id=100 + table.version
        )
        append_new_request_rows(
            table,
            make_df(spark, schemas.RESPONSES, [response, response]),
            feed,
            all_fields=True,
        )
    return table.read()


def test_schema_evolution_adds_new_fields_with_stable_column_mapping(spark, tmp_path):
    table = Bronze(spark, tmp_path).shots
    bodies = [
        make_shots_body(
            1,
            addedTime=2,
            review={"checks": ["foul"], "slug": "x", "by": None},
            match_id="theirs",
        ),
        make_shots_body(2, addedTime="two", added_time=3),
        make_shots_body(3, added_time=4.5, review={"by": 7}),
    ]
    assert (
        dict(append_response_bodies(spark, table, SHOTS, bodies[0]).dtypes)["review_by"]
        == "void"
    )
    df = append_response_bodies(spark, table, SHOTS, *bodies[1:])
    append_new_request_rows(
        table,
        make_df(
            spark,
            schemas.RESPONSES,
            [make_response(9, "shots", make_shots_body(9), match_id=100)],
        ),
        SHOTS,
    )
    new_columns = [
        "added_time",
        "match_id_string",
        "review_by",
        "review_checks",
        "added_time_string",
        "added_time_number",
    ]
    assert df.columns == [*schemas.SHOTS.names, "response_id", "item_no", *new_columns]
    assert values(table.read(), "id", "xg", *new_columns) == [
        (1, 0.25, 2, "theirs", None, '["foul"]', None, None),
        (2, 0.25, None, None, None, None, "two", 3),
        (3, 0.25, None, None, 7, None, None, 4.5),
    ]


def test_event_append_shuffles_fewer_bytes_than_plain_repartition(spark, tmp_path):
    table = Bronze(spark, tmp_path).events
    randrange = random.Random(1).randrange
    coordinates = [[randrange(1000) / 10 for _ in range(4)] for _ in range(10_000)]
    passes = [
        {
            "playerCoordinates": {"x": x1, "y": y1},
            "passEndCoordinates": {"x": x2, "y": y2},
        }
        for x1, y1, x2, y2 in coordinates
    ]
    with shuffled_rows(spark, in_bytes=True) as bytes_per_stage:
        append_new_request_rows(
            table,
            make_df(
                spark,
                schemas.RESPONSES,
                [make_response(1, "events", {"passes": passes})],
            ),
            EVENTS,
        )
        df = table.read()
        df.repartition("match_id").collect()
    *_, append_bytes, baseline_bytes = filter(None, bytes_per_stage)
    assert append_bytes < 0.9 * baseline_bytes
    assert values(df, *schemas.EVENTS.names[-4:]) == sorted(map(tuple, coordinates))


def test_large_integers_retain_precision(spark, tmp_path):
    bodies = [
        make_events_body(eventId=2**53 + 1, long=10**30 + 1),
        make_events_body(eventId=0.5, long=1),
    ]
    df = append_response_bodies(spark, Bronze(spark, tmp_path).events, EVENTS, *bodies)
    assert values(df, "event_id", "event_id_number", "long") == [
        (2**53 + 1, None, 10**30 + 1),
        (None, 0.5, 1),
    ]


def test_event_ingestion_preserves_all_fields_and_reuses_imported_columns(
    spark, tmp_path
):
    table = Bronze(spark, tmp_path).events
    spark.sql(
        "SELECT 1L AS match_id, false AS is_home, 30 AS `player.age`"
    ).write.parquet(str(tmp_path / "old"))
    table.adopt(str(tmp_path / "old"))
    fields = {
        "isHome": True,
        "slug": "kept",
        "player": {"age": 31},
        "playerCoordinates.x": 7,
    }
    df = append_response_bodies(spark, table, EVENTS, make_events_body(**fields))
    assert values(
        df,
        "is_home",
        "`player.age`",
        "slug",
        "player_coordinates_x",
        "player_coordinates_x_number",
    ) == [
        (False, 30, None, None, None),
        (True, 31, "kept", 50, 7),
    ]


def test_open_schema_ingestion_loads_all_values_of_new_fields(spark, export):
    sql = f"""SELECT kind, count() FILTER (value_type != 'null') FROM ({load_statement("response_leaves")})
        SEMI JOIN (
            FROM ({load_statement("request_outcomes")}) ANTI JOIN raw_events USING (match_id, player_id)
            WHERE kind = 'events' OR match_id NOT IN (SELECT match_id FROM raw_shots)
        ) USING (response_id)
        WHERE kind = 'events' OR NOT regexp_matches(field_path, 'fieldTranslations|slug|userCount')
        GROUP BY kind, field_path ORDER BY ALL"""
    column_stats = ingestion.ingest_open_schema(spark, export)
    is_request_column = (
        "column_name IN ('response_id', 'item_no', 'match_id', 'event_category')"
    )
    payload_stats = column_stats.filter(
        f"NOT ({is_request_column} OR column_name = 'player_id' AND table_name = 'events')"
    )
    assert values(payload_stats, "table_name", "landed_values") == [
        tuple(r.values()) for r in run_sql(sql, export).to_pylist()
    ]
    assert {"is_home", "deep_er_still", "review_clip_video_slug"} <= set(
        values(column_stats.filter("is_new"), "column_name")
    )
