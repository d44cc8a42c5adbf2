"""Silver layer queries: the cleaned tables and the intermediate steps of action valuation."""

from pyspark.sql import DataFrame, SparkSession

from halfspace.frames import project, union_all
from halfspace.functions.numeric import exact_sum, feed_sum
from halfspace.functions.pitch import THREAT_PLACES
from halfspace.operators.actions import (
    ACTION_COLUMNS,
    COORDINATES,
    METRES,
    THREAT,
    ZONES,
    refine_actions,
)
from halfspace.operators.lineups import APPEARANCE_KEY, clean_lineups
from halfspace.operators.profiling import ACTION_TYPE_KEYS
from halfspace.operators.shots import clean_shots
from halfspace.plans.lake import RAW_TABLES
from halfspace.plans.silver import run_silver
from halfspace.queries.tables import (
    Tables,
    create_lake_from_export,
    create_scratch_lake,
)


def silver_refine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the three silver tables and return row, match and player counts and a control total for each."""
    lake = create_lake_from_export(spark, folder, RAW_TABLES)
    silver = run_silver(spark, lake.bronze.folder, lake.silver.folder)
    control_total_exprs = {
        "lineups": "double(sum(minutes_played))",
        "shots": feed_sum("xg"),
        "actions": exact_sum("xt_delta", THREAT_PLACES),
    }
    return union_all(
        project(
            silver.tables[name].read(),
            table_name=f"'{name}'",
            row_count="count(*)",
            matches="count(DISTINCT match_id)",
            players="count(DISTINCT player_id)",
            control_total=f"coalesce({total_expr}, 0D)",
        )
        for name, total_expr in control_total_exprs.items()
    )


def silver_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cleaned lineups table: one row per player and match, with team name and season."""
    catalog = Tables(spark, folder)
    return create_scratch_lake(spark).silver.lineups.replace(
        clean_lineups(catalog.raw("lineups"), catalog.calendar)
    )


def silver_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cleaned shots table, dropping placeholders and own goals and converting coordinates to metres."""
    return create_scratch_lake(spark).silver.shots.replace(
        clean_shots(Tables(spark, folder).raw("shots"))
    )


def silver_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each action with match and player context, geometry, expected threat (xT) gain and turnover risk."""
    catalog = Tables(spark, folder)
    actions_df = refine_actions(
        catalog.raw("events", extra_columns=True), catalog.lineups, catalog.calendar
    )
    return project(
        create_scratch_lake(spark).silver.actions.replace(actions_df), *ACTION_COLUMNS
    )


def action_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each action's coordinates in metres, grid cells, progression and length."""
    return project(
        Tables(spark, folder).valued_events,
        *APPEARANCE_KEY,
        *COORDINATES,
        *METRES,
        *ZONES,
    )


def action_threat(spark: SparkSession, folder: str) -> DataFrame:
    """Return each action's xT grid values, xT gain and turnover risk."""
    return project(
        Tables(spark, folder).valued_events,
        *APPEARANCE_KEY,
        *ACTION_TYPE_KEYS,
        "outcome",
        *ZONES,
        *THREAT,
    )
