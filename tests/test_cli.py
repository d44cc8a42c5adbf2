"""End-to-end tests that run the CLI commands in sequence against a single data lake."""

import re

import pyarrow.parquet as pq
import pytest

from halfspace import schemas
from halfspace.cli import QUERIES, main
from halfspace.plans.lake import Lake
from halfspace.queries.statements import load_statement
from halfspace.sources.table import Table
from tests.comparing import assert_same_rows, run_sql
from tests.rows import make_arrow_table, make_shot, values


def test_layers_run_independently_and_queries_read_from_lake(
    spark, data_dir, tmp_path, capsys
):
    export_dir = str(data_dir / "sf0.001")
    lake_root = str(tmp_path / "lake")
    lake = Lake(spark, lake_root)
    main(["adopt", export_dir, lake_root])
    for command in ("refine", "build", "profiles", "quarantine"):
        main([command, lake_root])
    for name in (
        "xt_profiles",
        "finishing_profiles",
        "adjusted_player_match",
        "club_percentiles",
    ):
        assert_same_rows(
            lake.gold.tables[name].read(), run_sql(load_statement(name), export_dir)
        )
    quarantined_count = run_sql(
        f"SELECT sum(actions) FROM ({load_statement('audit_action_locations')}) WHERE finding != 'ok'",
        export_dir,
    )
    assert f"set aside {quarantined_count[0][0]} actions" in capsys.readouterr().out

    def partition_sort_key(path):
        return int(re.search(r"_range=(\d+)", path)[1]), path

    files = sorted(lake.gold.team_match.read().inputFiles(), key=partition_sort_key)
    stored_rows = [
        row
        for path in files
        for row in pq.ParquetFile(path.removeprefix("file:")).read().to_pylist()
    ]
    sort_keys = [
        (row["season_id"], row["round"], row["match_id"], row["team_side"] == "away")
        for row in stored_rows
    ]
    assert sort_keys == sorted(sort_keys)

    assert all(
        "/gold/player_match/" in path
        for path in QUERIES["top_match_players"](spark, lake_root).inputFiles()
    )
    main(
        [
            "query",
            "top_match_players",
            lake_root,
            "--parameters",
            '{"k": 2}',
            "--output",
            str(tmp_path / "top"),
        ]
    )
    expected = run_sql(
        f"FROM ({load_statement('top_match_players')}) WHERE place <= 2", export_dir
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "top")), expected)

    for name in (
        "team_zone_threat_map",
        "reconcile_layers",
        "pending_player_events",
        "scouting_report",
    ):
        assert_same_rows(
            QUERIES[name](spark, lake_root), run_sql(load_statement(name), export_dir)
        )

    main(["quarantine", lake_root])
    capsys.readouterr()
    main(["unused", lake_root])
    assert [
        line.split("/data/")[0] for line in capsys.readouterr().out.splitlines()
    ] == [lake.silver.quarantine.path]

    main(["publish", lake_root, str(tmp_path / "public")])
    main(["ingest", f"{export_dir}/api_responses.parquet", lake_root, "--all-fields"])
    main(["refresh", lake_root])
    assert "is_home" in lake.bronze.events.read().columns
    expected_after_refresh = run_sql(
        load_statement("incremental_gold_refresh"), export_dir
    ).drop_columns("refreshed")
    assert_same_rows(lake.gold.player_match.read(), expected_after_refresh)

    capsys.readouterr()
    main(["publish", lake_root, str(tmp_path / "public")])
    published_paths = dict(
        line.split() for line in capsys.readouterr().out.splitlines()
    )
    assert_same_rows(
        pq.read_table(published_paths["player_match"]), expected_after_refresh
    )


def test_stream_processes_files_from_input_directory(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "live"
    input_dir.mkdir()
    pq.write_table(
        make_arrow_table(schemas.SHOTS, [make_shot("goal")]),
        input_dir / "first.parquet",
    )
    main(["stream", "scoreboard", str(input_dir), str(output_dir)])
    assert values(Table(spark, output_dir / "table").read(), "home_goals") == [1]
    with pytest.raises(SystemExit, match="--calendar-from"):
        main(["stream", "player-threat", str(input_dir), str(output_dir)])


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )


@pytest.mark.parametrize("command", ["refine", "build", "refresh"])
def test_missing_lake_path_raises_and_writes_nothing(spark, tmp_path, command):
    with pytest.raises(FileNotFoundError):
        main([command, str(tmp_path / "absent")])
    assert not list(tmp_path.iterdir())
