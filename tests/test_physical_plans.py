"""Test physical plan properties that affect scalability, such as shuffles, pushdown and skew handling."""

import re

import pytest

from halfspace import schemas
from halfspace.cli import QUERIES
from halfspace.frames import aggregate, conform_to_schema, with_column_exprs, project
from halfspace.operators import skew
from halfspace.operators.actions import value_events, with_context
from halfspace.operators.calendar import current_calendar, with_season
from halfspace.operators.lineups import clean_lineups
from halfspace.operators.matches import player_match
from halfspace.operators.shots import clean_shots
from halfspace.operators.teams import zone_threat_map
from halfspace.plans.lake import Gold
from halfspace.queries.tables import Tables
from halfspace.sources import scope
from tests.comparing import assert_same_rows
from tests.measuring import shuffled_rows
from tests.rows import values


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


@pytest.mark.parametrize("name", ["action_geometry", "action_threat"])
def test_action_valuation_has_no_shuffles_joins_or_python_udfs(spark, export, name):
    assert not re.search(
        "Exchange|Join|Python", get_executed_plan(QUERIES[name](spark, export))
    )


@pytest.mark.usefixtures("many_partitions")
def test_player_match_shuffles_each_input_once(spark, export):
    tables = Tables(spark, export)
    plan = get_executed_plan(
        player_match(
            QUERIES["silver_lineups"](spark, export), tables.valued_events, tables.shots
        )
    )
    assert plan.count("Exchange") == 3
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(match_id#\w+, player_id#\w+, \d+\)", plan
            )
        )
        == 3
    )
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_queries_prune_tables_and_columns_and_push_down_filters(spark, export):
    assert "raw_events" not in get_executed_plan(
        QUERIES["audit_match_results"](spark, export)
    )
    plan = get_executed_plan(QUERIES["duel_outcome_counts"](spark, export))
    assert (
        "ReadSchema: struct<event_category:string,event_action_type:string,outcome:boolean>"
        in plan
    )
    assert "PushedFilters: [In(event_action_type" in plan


def test_response_body_is_parsed_once_and_kind_filter_is_pushed_down(spark, export):
    assert (
        get_executed_plan(QUERIES["accepted_rounds"](spark, export)).count("parseJson")
        == 1
    )
    assert "EqualTo(kind,events)" in get_executed_plan(
        QUERIES["parse_event_responses"](spark, export)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, export):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(QUERIES["top_defensive_games"](spark, export)),
    )


@pytest.fixture
def one_hot_pair(spark, many_partitions):
    """Return (events, lineups, calendar) with one hot (match_id, player_id) key.

    The key accounts for 75% of the 100,000 events, which span eight partitions.
    """
    skewed_key_expr = "if(id % 4 = 0, id % 100, 7)"
    events = project(
        spark.range(100_000, numPartitions=8),
        match_id=skewed_key_expr,
        player_id=skewed_key_expr,
        noise="xxhash64(id)",
    )
    ids_df = project(spark.range(100), match_id="id", player_id="id", season_id="1")
    calendar = current_calendar(conform_to_schema(ids_df, schemas.CALENDAR))
    return (
        events,
        clean_lineups(conform_to_schema(ids_df, schemas.LINEUPS), calendar),
        calendar,
    )


def test_aqe_splits_skewed_partition_in_calendar_join(one_hot_pair, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    events, _, calendar = one_hot_pair
    joined_df = with_season(events, calendar)
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_context_join_splits_hot_key_across_partitions(one_hot_pair, monkeypatch):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 10_000)
    joined_df = with_column_exprs(
        with_context(*one_hot_pair), task="spark_partition_id()"
    )
    partition_sizes = values(
        aggregate(joined_df, ["task"], size="count(season_id)"), "size"
    )
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 12_500


def test_context_join_splits_large_range_and_hot_key_across_partitions(
    one_hot_pair, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 10_000)
    monkeypatch.setattr(scope, "MAX_ROWS_PER_SHARE", 10_000)
    joined_df = with_column_exprs(
        with_context(*one_hot_pair, scope.MATCH_PARTITIONING),
        task="spark_partition_id()",
    )
    partition_sizes = values(
        aggregate(joined_df, ["task"], size="count(season_id + _range)"), "size"
    )
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 12_500


@pytest.mark.usefixtures("many_partitions")
def test_player_match_write_does_not_shuffle_wide_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scope, "MAX_ROWS_PER_SHARE", 300)
    ids_df = project(
        spark.range(2000),
        "id",
        match_id="id % 3 * 4096",
        player_id="id",
        season_id="1",
        shot_type="'goal'",
    )
    subset_df = ids_df.filter("id < 100")
    calendar = current_calendar(
        conform_to_schema(ids_df.filter("id < 3"), schemas.CALENDAR)
    )
    lineups = clean_lineups(
        conform_to_schema(ids_df.union(subset_df), schemas.LINEUPS),
        calendar,
        scope.MATCH_PARTITIONING,
    ).drop("_range")
    inputs = lineups.localCheckpoint(), value_events(
        conform_to_schema(subset_df, schemas.EVENTS)
    )
    shots = clean_shots(conform_to_schema(subset_df, schemas.SHOTS))
    table = Gold(spark, tmp_path).player_match
    with shuffled_rows(spark) as rows_per_stage:
        table.replace(player_match(*inputs, shots, table.ranges))
    assert [row_count for row_count in rows_per_stage if row_count > 100] == [2000]
    assert_same_rows(table.read(), player_match(*inputs, shots))


@pytest.mark.usefixtures("many_partitions")
def test_event_preview_shuffles_matches_not_actions(spark, export):
    tables = Tables(spark, export)
    with shuffled_rows(spark) as rows_per_stage:
        assert QUERIES["event_preview"](spark, export).toArrow().num_rows == 10
    assert (
        max(rows_per_stage)
        < 4 * tables.calendar.count()
        < tables.raw("events").count() / 50
    )


@pytest.mark.usefixtures("many_partitions")
def test_match_comparison_filters_actions_before_valuation(spark, export):
    plan = get_executed_plan(QUERIES["match_comparison"](spark, export))
    assert re.search(
        r"LeftSemi.*\n(.*Project.*\n)?.*Filter.*\n.*FileScan.*raw_events.*GreaterThanOrEqual",
        plan,
    )


@pytest.mark.parametrize("name", ["flatten_shot_fields", "feed_field_census"])
def test_json_is_flattened_without_python_udfs(spark, export, name):
    assert "Python" not in get_executed_plan(QUERIES[name](spark, export))


def test_silver_actions_skip_redundant_season_and_team_joins(spark, export):
    tables = Tables(spark, export)
    actions = QUERIES["silver_actions"](spark, export)
    assert "Join" not in get_executed_plan(
        zone_threat_map(actions, tables.lineups)
    ) + get_executed_plan(with_season(actions, tables.calendar))
