import re
from datetime import date
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from halfspace import schemas
from halfspace.operators.responses import SHOTS
from halfspace.plans.bronze import append_new_request_rows, run_bronze
from halfspace.plans.compaction import compact_files
from halfspace.plans.importing import Store, import_stores
from halfspace.sources import drifting
from halfspace.sources.drifting import scan_union_by_name
from halfspace.sources.table import Table
from tests.rows import make_events_body, make_df, make_response, make_shots_body, values
from tests.stopping import SimulatedCrashError, stopping_after


def write(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_compaction_merges_schemas_and_preserves_source_files(spark, tmp_path):
    folder = tmp_path / "files"
    write(folder / "a.parquet", x=[1, 1], flag=[None, None], mixed=[True, True])
    write(folder / "b.parquet", note=["new"], mixed=["yes"], flag=[True], x=[2.5])
    write(folder / "older" / "c.parquet", X=pa.array([3], pa.int32()))
    (folder / "d.empty").touch()
    source_files = sorted(folder.rglob("*"))

    table = Table(spark, tmp_path / "table")
    for _ in range(2):
        compacted = compact_files(folder, table)
    assert dict(compacted.dtypes) == {
        "x": "double",
        "flag": "boolean",
        "mixed": "string",
        "note": "string",
    }
    assert values(table.read(), "x", "flag", "mixed", "note") == [
        (1, None, "true", None),
        (1, None, "true", None),
        (2.5, True, "yes", "new"),
        (3, None, None, None),
    ]
    assert len(compacted.inputFiles()) == 1
    assert sorted(folder.rglob("*")) == source_files


def test_compaction_raises_without_data_files(spark, tmp_path):
    (tmp_path / "a.empty").touch()
    with pytest.raises(FileNotFoundError):
        compact_files(tmp_path, Table(spark, tmp_path / "table"))


def test_scan_uses_native_reader_and_supports_batching(spark, tmp_path, monkeypatch):
    for index, point in enumerate(
        [{"x": 1, "y": None}, {"y": 2.5, "x": 0.5}, None, {"x": 3}]
    ):
        write(tmp_path / f"{index}.parquet", point=[point], tags=[["a"] * index])
    expected = [(0.5, 2.5, 1), (1, None, 0), (3, None, 3), (None, None, 2)]
    df = scan_union_by_name(spark, tmp_path)
    assert values(df, "point.x", "point.y", "size(tags)") == expected
    assert not re.search(
        "Python|Arrow|binaryFile|RDD",
        df._jdf.queryExecution().executedPlan().toString(),
    )
    monkeypatch.setattr(drifting, "FILES_PER_BATCH", 2)
    assert (
        values(scan_union_by_name(spark, tmp_path), "point.x", "point.y", "size(tags)")
        == expected
    )


def make_season_store(folder, season_id, age):
    """Create a store with season-specific paths and a single match whose ID equals the season ID."""
    store = Store(season_id, *(folder / f"{name}-{season_id}" for name in "abcd"))
    match_ids = [season_id]
    write(
        store.calendar,
        match_id=match_ids,
        round=[3],
        matchDay=[date(2025, 3, season_id)],
        referee=[None],
    )
    write(
        store.lineups,
        match_id=match_ids * 2,
        player_id=[2, 5],
        position=["M"] * 2,
        minutes_played=[90.0] * 2,
    )
    event_columns = {
        "eventActionType": ["pass"],
        "playerCoordinates.x": [50],
        "event_category": ["passes"],
    }
    write(
        store.events / f"match_{season_id}_player_2.parquet",
        match_id=match_ids,
        player_id=[2],
        **event_columns,
    )
    shooter = {"id": 2, "slug": "x", "age": age}
    write(
        store.shots / f"match_{season_id}_shots.parquet",
        match_id=match_ids,
        time=[9],
        player=[shooter],
    )
    for marker in (
        f"match_{season_id}_player_2.empty",
        f"match_{season_id}_player_3.empty",
    ):
        (store.events / marker).touch()
    (store.shots / "match_4.empty").touch()
    return store


def test_store_import_preserves_source_files_and_supports_incremental_ingestion(
    spark, tmp_path
):
    stores = [
        make_season_store(tmp_path / "stores", season_id, age)
        for season_id, age in ((7, 30), (8, 20.5))
    ]
    source_files = sorted((tmp_path / "stores").rglob("*"))
    initial_files = (
        import_stores(spark, stores[:1], tmp_path / "bronze").events.read().inputFiles()
    )
    with pytest.raises(SimulatedCrashError), stopping_after(3):
        import_stores(spark, stores, tmp_path / "bronze")
    with stopping_after(2):
        for _ in range(2):
            bronze = import_stores(spark, stores, tmp_path / "bronze")

    calendar = values(
        bronze.calendar.read(), "season_id", "round", "match_day", "referee"
    )
    assert calendar == [(7, 3, "2025-03-07", None), (8, 3, "2025-03-08", None)]
    assert (
        values(bronze.lineups.read(), "player_position", "minutes_played")
        == [("M", 90)] * 4
    )
    events = bronze.events.read()
    assert (
        values(events, "event_action_type", "player_coordinates_x", "outcome")
        == [("pass", 50, None)] * 2
    )
    assert set(initial_files) < set(events.inputFiles())
    assert values(bronze.ledger.read(), "match_id", "player_id", "state") == [
        (4, None, "empty"),
        *(
            (match_id, *entry)
            for match_id in (7, 8)
            for entry in [(2, "loaded"), (3, "empty"), (None, "loaded")]
        ),
    ]
    assert sorted((tmp_path / "stores").rglob("*")) == source_files

    event_responses = [
        make_response(n, "events", make_events_body(), match_id=7, player_id=n)
        for n in (2, 5)
    ]
    run_bronze(make_df(spark, schemas.RESPONSES, event_responses), bronze.folder)
    assert values(bronze.events.read(), "match_id", "player_id") == [
        (7, 2),
        (7, 5),
        (8, 2),
    ]
    shot_responses = make_df(
        spark,
        schemas.RESPONSES,
        [make_response(9, "shots", make_shots_body(1, player={"id": 2, "age": 40}))],
    )
    append_new_request_rows(bronze.shots, shot_responses, SHOTS, all_fields=True)
    assert bronze.shots.read().columns == [
        *schemas.SHOTS.names,
        "player_age",
        "response_id",
        "item_no",
    ]
    assert values(bronze.shots.read(), "player_age", "time_minute") == [
        (20.5, 9),
        (30, 9),
        (40, None),
    ]


def test_in_task_reader_matches_native_reader_under_schema_drift(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(drifting, "_ROWS_PER_HANDOVER", 2)
    write(
        tmp_path / "a.parquet",
        x=[1, 2, 3],
        mixed=[1.0] * 3,
        never=[None] * 3,
        at=[{"x": 1, "y": None}, None, {}],
    )
    write(
        tmp_path / "b.parquet",
        mixed=["yes"],
        x=[4.5],
        at=[{"y": 2.5, "X": 0.5}],
        tags=[[{"n": 1}, None]],
    )
    write(
        tmp_path / "c.parquet",
        X=pa.array([5], pa.int32()),
        tags=[[{"m": "a"}]],
        **{"a.b": [date(2025, 3, 1)]},
    )
    write(tmp_path / "d.parquet", x=pa.array([], pa.int64()))
    write(
        tmp_path / "e.parquet",
        x=[6],
        mixed=pa.array(["no"], pa.large_string()),
        at=[None],
    )
    native_df, in_task_df = (
        scan_union_by_name(spark, tmp_path, in_tasks=in_tasks)
        for in_tasks in (False, True)
    )
    assert in_task_df.dtypes == native_df.dtypes
    assert in_task_df.orderBy("x").collect() == native_df.orderBy("x").collect()


def test_scan_count_does_not_grow_with_stores_or_files(spark, tmp_path):
    stores = [
        make_season_store(tmp_path / "all stores+é", season_id, 30)
        for season_id in range(5, 15)
    ]
    with mock.patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=DataFrameReader.parquet
    ) as scan_spy:
        bronze = import_stores(spark, stores, tmp_path / "bronze")
    assert [
        len(call.args) - 1
        for call in scan_spy.call_args_list
        if "all stores" in call.args[1]
    ] == [10, 10]
    assert values(bronze.calendar.read(), "match_id", "season_id") == [
        (n, n) for n in range(5, 15)
    ]
    assert (
        values(bronze.events.read(), "match_id")
        == values(bronze.shots.read(), "match_id")
        == list(range(5, 15))
    )
