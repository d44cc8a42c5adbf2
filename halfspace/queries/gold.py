"""Gold layer queries: player and team aggregates by match and season, percentiles and profiles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from halfspace.frames import aggregate, project, union_all
from halfspace.functions.numeric import exact_sum
from halfspace.operators import actions, matches, percentiles, seasons
from halfspace.operators.measures import MEASURE_PLACES
from halfspace.plans.all_layers import rebuild_lake, run_all_layers
from halfspace.plans.lake import CORE_GOLD_TABLES, RAW_TABLES
from halfspace.plans.publishing import publish_gold
from halfspace.queries.tables import (
    Tables,
    create_lake_from_export,
    create_scratch_lake,
)
from halfspace.sources.scratch import materialize


def _compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    combined_df = union_all(
        project(
            df,
            "season_id",
            "passes_total",
            "xt_total",
            table_name=f"'{name}'",
            width=str(len(df.columns)),
        )
        for name, df in tables.items()
    )
    return aggregate(
        combined_df,
        ["table_name", "season_id"],
        row_count="count(*)",
        column_count="max(width)",
        passes_total="sum(passes_total)",
        xt_total=exact_sum("xt_total", MEASURE_PLACES),
    )


def gold_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and the four core gold tables, and return row counts and control totals by gold table and season."""
    gold = rebuild_lake(create_lake_from_export(spark, folder, RAW_TABLES)).gold
    return _compute_control_totals(
        {name: gold.tables[name].read() for name in CORE_GOLD_TABLES}
    ).drop("column_count")


def publish_gold_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish gold before and after ingestion, and return control totals for each edition read as plain Parquet."""
    lake = rebuild_lake(create_lake_from_export(spark, folder))

    def publish_and_summarize(edition: int) -> DataFrame:
        paths = publish_gold(spark, lake.gold.folder, f"{lake.root}/published")
        published_dfs = {
            name: spark.read.parquet(path, recursiveFileLookup=True)
            for name, path in paths.items()
        }
        return materialize(
            project(
                _compute_control_totals(published_dfs), f"{edition} AS edition", "*"
            )
        )

    initial_totals_df = publish_and_summarize(1)
    run_all_layers(Tables(spark, folder).responses, lake.root)
    return initial_totals_df.union(publish_and_summarize(2))


def player_match_action_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate expected threat (xT) and action counts by player and match, including players with no lineup row."""
    return matches.action_totals(Tables(spark, folder).valued_events)


def player_match_shot_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate shots, goals, expected goals (xG) and shooting added value by player and match."""
    return matches.shot_totals(Tables(spark, folder).shots)


def gold_player_match(spark: SparkSession, folder: str) -> DataFrame:
    """Build the player-match table: one row per lineup player and match, with 25 measures."""
    catalog = Tables(spark, folder)
    player_matches_df = matches.player_match(
        catalog.lineups, catalog.valued_events, catalog.shots
    )
    return create_scratch_lake(spark).gold.player_match.replace(player_matches_df)


def team_match_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the 25 measures by team and match."""
    return matches.team_totals(Tables(spark, folder).player_matches)


def gold_team_match(spark: SparkSession, folder: str) -> DataFrame:
    """Build the team-match table: one row per team and match, with opponent measures, result and a possession proxy."""
    return create_scratch_lake(spark).gold.team_match.replace(
        matches.team_match(Tables(spark, folder).player_matches)
    )


def player_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's season totals, per position and overall."""
    return seasons.aggregate_season_totals(Tables(spark, folder).player_matches)


def gold_player_season(spark: SparkSession, folder: str) -> DataFrame:
    """Build the master player table: season totals with efficiency ratios and per-90 rates."""
    return create_scratch_lake(spark).gold.player_season.replace(
        seasons.player_season(Tables(spark, folder).player_matches)
    )


def gold_scouting_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 14 percentiles against same-season peers for outfield players with at least 180 minutes in a position."""
    percentiles_df = percentiles.compute_scouting_percentiles(
        Tables(spark, folder).player_seasons
    )
    return create_scratch_lake(spark).gold.scouting.replace(percentiles_df)


def club_season(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each player's season by club and position, with ratios and rates."""
    return create_scratch_lake(spark).gold.club_season.replace(
        seasons.club_season(Tables(spark, folder).player_matches)
    )


def club_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute positional percentiles per player and club, including goalkeepers."""
    percentiles_df = percentiles.club_percentiles(
        seasons.club_season(Tables(spark, folder).player_matches)
    )
    return create_scratch_lake(spark).gold.club_percentiles.replace(percentiles_df)


def global_position_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles by position across all seasons for scouting-eligible players."""
    return percentiles.compute_global_percentiles(Tables(spark, folder).scouted)


def approx_global_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the all-season percentiles with quantile sketches, to within 1.5 percentile points."""
    return percentiles.compute_global_percentiles(
        Tables(spark, folder).scouted, approximate=True
    )


def adjusted_action_values(spark: SparkSession, folder: str) -> DataFrame:
    """Score each action with the adjusted xT model, which penalizes turnovers and rewards defensive actions."""
    action_values_df = actions.adjusted_actions(Tables(spark, folder).adjusted_events)
    return create_scratch_lake(spark).gold.adjusted_actions.replace(action_values_df)


def adjusted_player_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return adjusted and base xT totals for each lineup player and match."""
    catalog = Tables(spark, folder)
    totals_df = matches.adjusted_player_match(catalog.lineups, catalog.adjusted_events)
    return create_scratch_lake(spark).gold.adjusted_player_match.replace(totals_df)


def player_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's name, primary position and playing time per season."""
    return Tables(spark, folder).identities


def xt_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Break down outfield players' adjusted xT into passing, carrying, dribbling and defending."""
    return create_scratch_lake(spark).gold.xt_profiles.replace(
        Tables(spark, folder).xt_profiles
    )


def finishing_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return outfield players' goals versus xG, and their shooting added value."""
    return create_scratch_lake(spark).gold.finishing_profiles.replace(
        Tables(spark, folder).finishing_profiles
    )
