import json
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from halfspace.sources import table as table_module
from halfspace.sources.files import HadoopPath
from halfspace.sources.scope import RangePartitioning, KeyScope
from halfspace.sources.scratch import materialize_iteration, new_scratch_path
from halfspace.sources.table import Table
from tests.rows import make_df, values

KEY_VALUE_SCHEMA = "key int, value string"
KEY_PARTITIONING = RangePartitioning("key", 4)


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    assert (
        Table(spark, tmp_path, StructType.fromDDL(KEY_VALUE_SCHEMA)).read().collect()
        == []
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_self_overwrite_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = Table(spark, tmp_path, order_by=["id"])
    snapshot_df = table.replace(spark.range(3))
    table.replace(table.read().selectExpr("10 - id AS id"))
    assert [row.id for row in table.read().collect()] == [8, 9, 10]
    assert values(snapshot_df, "id") == [0, 1, 2]
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('stopped for the test')) AS id"
            )
        )
    assert values(table.read(), "id") == [0, 1, 2]


def test_append_supports_schema_evolution_and_incremental_reads(spark, tmp_path):
    table = Table(spark, tmp_path, ranges=KEY_PARTITIONING)
    table.append(
        spark.sql("SELECT 1 AS key, 5L AS amount, NULL AS later"), {"first": 1}
    )
    table.append(
        spark.sql("SELECT 2 AS key, 0.5D AS amount, true AS later, 'b' AS value"),
        {"second": 2},
    )
    reopened = Table(spark, tmp_path)
    assert values(reopened.read(), "key", "amount", "later", "value") == [
        (1, 5, None, None),
        (2, 0.5, True, "b"),
    ]
    assert (
        values(table.read(after=1), "key"),
        values(table.read(version=1), "key"),
    ) == ([2], [1])
    assert reopened.notes == {"first": 1, "second": 2}
    with pytest.raises(ValueError, match="stores key as int"):
        table.append(make_df(spark, "key string", [("x",)]))


def test_append_compacts_range_and_preserves_row_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PIECES_PER_RANGE", 3)
    table = Table(spark, tmp_path, ranges=KEY_PARTITIONING)
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [(0, "a"), (100, "elsewhere")]))
    for value in "bcd":
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [(1, value)]))
    assert len(table.read().inputFiles()) == 2
    assert values(table.read(), "value") == [*"abcd", "elsewhere"]
    assert values(table.read(after=2), "value") == ["c", "d"]
    assert len(table.unused_folders()) == 4


def upsert(table, rows, removed=()):
    keys_df = make_df(
        table.spark, KEY_VALUE_SCHEMA, [*rows, *((key, None) for key in removed)]
    )
    table.upsert(
        make_df(table.spark, KEY_VALUE_SCHEMA, rows),
        KeyScope(keys_df, KEY_PARTITIONING),
    )


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(
        make_df(
            spark,
            KEY_VALUE_SCHEMA,
            [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (-50, "x"), (90, "gone")],
        )
    )
    upsert(table, [(1, "e"), (3, "f"), (None, "g")])
    upsert(table, [(3, "h"), (3, "i")], removed=[90])
    upsert(table, [])
    assert values(Table(spark, tmp_path).read(), "value") == [
        "c",
        "e",
        "g",
        "h",
        "i",
        "x",
    ]
    with pytest.raises(ValueError, match="partitioned by"):
        table.upsert(table.read(), KeyScope(table.read(), RangePartitioning("key", 1)))


def test_superseded_rows_are_filtered_on_read_until_compaction(
    spark, tmp_path, monkeypatch
):
    def supersede_and_read(rows, removed=()):
        keys_df = make_df(
            spark, KEY_VALUE_SCHEMA, [*rows, *((key, None) for key in removed)]
        )
        Table(spark, tmp_path).supersede(
            make_df(spark, KEY_VALUE_SCHEMA, rows), KeyScope(keys_df, KEY_PARTITIONING)
        )
        return "".join(values(table.read(), "value"))

    monkeypatch.setattr(table_module, "MAX_PIECES_PER_RANGE", 3)
    monkeypatch.setattr(table_module, "MAX_BROADCAST_VALUES", 5)
    table = Table(spark, tmp_path, ranges=KEY_PARTITIONING)
    table.replace(
        make_df(
            spark,
            KEY_VALUE_SCHEMA,
            [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (90, "e"), (91, "f")],
        )
    )
    assert supersede_and_read([(1, "g"), (None, "h")], removed=[90]) == "cfgh"
    assert table.unused_folders() == []
    assert supersede_and_read([(1, "i"), (1, "j")]) == "cfhij"
    assert [spark.read.parquet(path).columns for path in table.unused_folders()] == [
        ["key", "_since"]
    ]
    assert supersede_and_read([(2, "k")]) == "fhijk"
    assert supersede_and_read([(-50, "l")]) == "fhijkl"
    assert spark.read.parquet(*table.read().inputFiles()).count() == 6
    assert values(table.read(version=2), "value") == [*"cfgh"]
    assert values(table.read(after=2), "value") == [*"ijkl"]


def test_repeated_upserts_do_not_rewrite_unaffected_ranges(spark, tmp_path):
    table = Table(spark, tmp_path, ranges=KEY_PARTITIONING)
    initial_files = set(
        table.replace(
            make_df(spark, KEY_VALUE_SCHEMA, [(key, "old") for key in range(64)])
        ).inputFiles()
    )
    scope = KeyScope(make_df(spark, KEY_VALUE_SCHEMA, [(63, None)]), KEY_PARTITIONING)
    for i in range(40):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(63, str(i))]), scope)
    assert len(initial_files) == len(table.read().inputFiles()) == 4
    assert len(initial_files & set(table.read().inputFiles())) == 3
    assert values(table.read(), "value") == ["39"] + ["old"] * 63


def test_scoped_read_prunes_partitions_between_distant_keys(spark, tmp_path):
    table = Table(spark, tmp_path, ranges=KEY_PARTITIONING)
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(key, "a") for key in range(160)]))
    scoped_df = table.read(
        KeyScope(
            make_df(spark, KEY_VALUE_SCHEMA, [(1, None), (150, None)]), KEY_PARTITIONING
        )
    )
    assert values(scoped_df, "key") == [1, 150]
    assert sorted(path.split("/")[-2] for path in scoped_df.inputFiles()) == [
        "_range=0",
        "_range=9",
    ]


def test_scope_predicate_limits_interval_count_and_skips_widest_gaps(spark):
    keys = [-9000, *range(0, 3200, 16), 9000]
    scope = KeyScope(
        make_df(spark, KEY_VALUE_SCHEMA, [(key, None) for key in keys]),
        KEY_PARTITIONING,
    )
    df = spark.range(-9999, 9999).toDF("key")
    assert values(scope.only(df), "key") == keys
    assert str(scope._within_intervals()).count(">=") <= 4
    assert df.filter(scope._within_intervals()).count() < 3200


def test_latest_version_lookup_avoids_linear_scan(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(1))
    manifest = json.loads((tmp_path / "versions" / f"{1:012d}.json").read_text())
    for version in range(2, 10_001):
        (tmp_path / "versions" / f"{version:012d}.json").write_text(
            json.dumps(manifest | {"number": version})
        )
    with mock.patch.object(
        HadoopPath, "exists", autospec=True, side_effect=HadoopPath.exists
    ) as mock_exists:
        assert Table(spark, tmp_path).version == 10_000
    assert mock_exists.call_count < 30


def test_adopted_source_files_are_not_copied_or_modified(spark, tmp_path):
    source_dir = tmp_path / "source"
    spark.range(3).write.parquet(str(source_dir))
    source_files = sorted(source_dir.iterdir())
    table = Table(spark, tmp_path / "table")
    table.adopt(str(source_dir))
    assert values(table.read(), "id") == [0, 1, 2]
    assert not (tmp_path / "table" / "data").exists()
    table.replace(spark.range(1))
    assert sorted(source_dir.iterdir()) == source_files
    assert table.unused_folders() == []
    with pytest.raises(FileExistsError):
        table.adopt(str(source_dir))


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = HadoopPath(spark, tmp_path / "note")
    path.publish_text("é")
    with pytest.raises(FileExistsError):
        path.publish_text("other")
    assert path.read_text() == "é"


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


def test_materialize_iteration_keeps_size_estimates_bounded(spark):
    df = spark.range(10)
    for _ in range(5):
        df = materialize_iteration(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
