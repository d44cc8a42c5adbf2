"""Queries that ingest an export's API responses into a new lake seeded with its tables and return what was written."""

from pyspark.sql import DataFrame, SparkSession

from halfspace import schemas
from halfspace.frames import with_column_exprs, project, quoted, union_all
from halfspace.operators.percentiles import SCOUTING_METRICS
from halfspace.operators.reports import diff_scouting_tables
from halfspace.operators.responses import EVENTS, SHOTS, LINEAGE_COLUMNS
from halfspace.operators.seasons import PLAYER_LABELS
from halfspace.plans.all_layers import rebuild_lake, run_all_layers
from halfspace.plans.bronze import (
    BRONZE_TABLES,
    LEDGER_KEY,
    BatchIngestion,
    append_new_request_rows,
    run_bronze,
)
from halfspace.plans.lake import Lake
from halfspace.plans.refresh import (
    ingest_and_refresh,
    rebuild_player_match,
    refresh_player_match,
)
from halfspace.queries.tables import Tables, create_lake_from_export


def _prepare_ingestion(
    spark: SparkSession, folder: str, *tables: str
) -> tuple[Lake, DataFrame]:
    """Return a new lake seeded with the export's ``tables`` (all by default) and the responses to ingest."""
    return (
        create_lake_from_export(spark, folder, tables or BRONZE_TABLES),
        Tables(spark, folder).responses,
    )


def _ingest_through_lineups(
    spark: SparkSession, folder: str, *further_tables: str
) -> BatchIngestion:
    lake, responses_df = _prepare_ingestion(
        spark, folder, "calendar", "lineups", *further_tables
    )
    ingestion = BatchIngestion(responses_df, lake.bronze)
    ingestion.calendar()
    ingestion.lineups()
    return ingestion


def ingest_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the accepted pages and return the calendar, marking each row as kept, inserted or replaced."""
    lake, responses_df = _prepare_ingestion(spark, folder, "calendar")
    BatchIngestion(responses_df, lake.bronze).calendar()
    return project(lake.bronze.calendar.read(), *schemas.CALENDAR.names, "row_source")


def ingest_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Append lineups for finished matches that have none, and return the full lineups table."""
    lineups_df = _ingest_through_lineups(spark, folder).bronze.lineups.read()
    return project(lineups_df, *schemas.LINEUPS.names, is_new="response_id IS NOT NULL")


def ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest actions for players who played and have a pending request, and return the appended rows."""
    ingestion = _ingest_through_lineups(spark, folder, "events", "ledger")
    previous_version = ingestion.bronze.events.version
    ingestion.settle(EVENTS)
    return project(
        ingestion.bronze.events.read(after=previous_version),
        *LINEAGE_COLUMNS,
        *schemas.EVENTS.names,
    )


def ingest_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest shots for matches with a lineup and a pending request, and return the appended rows."""
    ingestion = _ingest_through_lineups(spark, folder, "shots", "ledger")
    previous_version = ingestion.bronze.shots.version
    ingestion.settle(SHOTS)
    return project(
        ingestion.bronze.shots.read(after=previous_version),
        *LINEAGE_COLUMNS,
        *schemas.SHOTS.names,
    )


def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingestion and return the ledger of completed and retryable requests, flagging states set by this run."""
    lake, responses_df = _prepare_ingestion(spark, folder)
    run_bronze(responses_df, lake.bronze.folder)
    return project(
        lake.bronze.ledger.read(), *LEDGER_KEY, "state", is_new="batch_id IS NOT NULL"
    )


def bronze_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full ingestion and return each bronze table's row counts before and after."""
    lake, responses_df = _prepare_ingestion(spark, folder)
    tables = lake.bronze.tables
    before_dfs = {
        name: project(table.read(), is_after="false") for name, table in tables.items()
    }
    run_bronze(responses_df, lake.bronze.folder)
    return union_all(
        project(
            union_all(
                [before_dfs[name], project(table.read(), "match_id", is_after="true")]
            ),
            table_name=f"'{name}'",
            rows_before="count_if(NOT is_after)",
            rows_after="count_if(is_after)",
            matches_after="count(DISTINCT match_id)",
        )
        for name, table in tables.items()
    )


def ingest_open_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Append new events and shots with schema evolution, keeping all feed fields, and profile the resulting columns."""
    lake, responses_df = _prepare_ingestion(spark, folder, "events", "shots")
    profile_dfs = []
    for feed, table in ((EVENTS, lake.bronze.events), (SHOTS, lake.bronze.shots)):
        existing_columns = table.read().columns
        append_new_request_rows(table, responses_df, feed, all_fields=True)
        evolved_df = table.read()
        stats_exprs = (
            f"""named_struct('column_name', '{name}', 'data_type', '{data_type}', 'is_new', {name not in existing_columns},
                'stored_values', count({quoted(name)}),
                'landed_values', count({quoted(name)}) FILTER (WHERE response_id IS NOT NULL))"""
            for name, data_type in evolved_df.dtypes
        )
        stats_df = project(evolved_df, columns=f"array({', '.join(stats_exprs)})")
        profile_dfs.append(
            project(stats_df, f"'{feed.kind}' AS table_name", "inline(columns)")
        )
    return union_all(profile_dfs)


def responses_to_scouting_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bronze, silver and gold layers and return the updated scouting percentiles."""
    lake, responses_df = _prepare_ingestion(spark, folder)
    scouting_df = run_all_layers(responses_df, lake.root).gold.scouting.read()
    return project(
        scouting_df,
        *PLAYER_LABELS,
        "total_minutes",
        "xt_p90",
        "xg_p90",
        *SCOUTING_METRICS,
    )


def incremental_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest responses, refresh only the affected matches, and flag them in the returned player-match table."""
    lake, responses_df = _prepare_ingestion(spark, folder)
    rebuild_player_match(lake.bronze, lake.gold.player_match)
    run_bronze(responses_df, lake.bronze.folder)
    affected_df = with_column_exprs(
        refresh_player_match(lake.bronze, lake.gold.player_match), refreshed="true"
    )
    gold_df = lake.gold.player_match.read()
    return project(
        gold_df.join(affected_df, "match_id", "left"),
        *gold_df.columns,
        refreshed="refreshed IS TRUE",
    )


def lake_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lake, refresh it incrementally from the responses, and return the scouting rows that changed."""
    lake, responses_df = _prepare_ingestion(spark, folder)
    before_df = rebuild_lake(lake).gold.scouting.read()
    return diff_scouting_tables(
        before_df, ingest_and_refresh(responses_df, lake.root).gold.scouting.read()
    )
