"""Data profiling and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from halfspace.operators import audits, profiling
from halfspace.operators.lineups import with_teams
from halfspace.operators.matches import player_match
from halfspace.plans.silver import run_quarantine
from halfspace.queries.tables import Tables, create_scratch_lake


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count actions by category, sorted by descending count."""
    return profiling.category_counts(Tables(spark, folder).raw("events"))


def action_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Count actions by category and type to show which combinations occur in the feed."""
    return profiling.action_catalog(Tables(spark, folder).raw("events"))


def duel_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count won, lost and unknown outcomes for tackles and dribbles."""
    return profiling.outcome_counts(Tables(spark, folder).raw("events"))


def adjusted_xt_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics of adjusted expected threat (xT) by action type."""
    return profiling.xt_distribution(Tables(spark, folder).adjusted_events)


def approx_xt_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of adjusted xT by season and action type."""
    catalog = Tables(spark, folder)
    return profiling.approximate_xt_quantiles(catalog.adjusted_events, catalog.calendar)


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct player and appearance counts for each action category, per season and overall."""
    catalog = Tables(spark, folder)
    return profiling.approximate_coverage(catalog.raw("events"), catalog.calendar)


def event_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Preview the first passes, shots and duels with their match context."""
    catalog = Tables(spark, folder)
    return profiling.event_preview(
        catalog.raw("events"), catalog.lineups, catalog.calendar, n=n
    )


def sample_silver_rows(
    spark: SparkSession, folder: str, n: int = 5, seed: int = 0
) -> DataFrame:
    """Return a small, reproducible random sample of each silver table for spot checks."""
    catalog = Tables(spark, folder)
    return profiling.sample_for_spot_check(
        catalog.valued_events, catalog.shots, catalog.lineups, n, seed
    )


def reconcile_layers(
    spark: SparkSession, folder: str, team: str | None = None
) -> DataFrame:
    """Reconcile each team's matches, players and minutes across bronze and the persisted silver and gold tables."""
    catalog = Tables(spark, folder, as_written=True)
    silver_df = catalog.lineups
    gold_df = catalog.player_matches
    if not catalog.is_lake:
        lake = create_scratch_lake(spark)
        silver_df = lake.silver.lineups.replace(silver_df)
        gold_df = lake.gold.player_match.replace(
            player_match(silver_df, catalog.valued_events, catalog.shots)
        )
    return audits.reconcile_layers(
        with_teams(catalog.raw("lineups"), catalog.calendar), silver_df, gold_df, team
    )


def audit_player_match(
    spark: SparkSession, folder: str, team: str | None = None
) -> DataFrame:
    """Check the persisted player-match table for missing core measures and invalid pass counts, by team."""
    catalog = Tables(spark, folder, as_written=True)
    player_matches_df = catalog.player_matches
    if not catalog.is_lake:
        player_matches_df = create_scratch_lake(spark).gold.player_match.replace(
            player_matches_df
        )
    return audits.audit_player_match(player_matches_df, team)


def audit_action_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Copy actions with missing or invalid coordinates to a quarantine table, and summarize the findings."""
    catalog = Tables(spark, folder)
    run_quarantine(catalog.raw("events"), create_scratch_lake(spark).silver)
    return audits.audit_locations(catalog.valued_events, catalog.calendar)


def audit_match_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report data completeness per match, including actions and shots dropped from the gold tables."""
    catalog = Tables(spark, folder)
    raw_lineups_df, events_df, raw_shots_df = (
        catalog.raw(name) for name in ("lineups", "events", "shots")
    )
    return audits.audit_coverage(
        catalog.calendar, raw_lineups_df, catalog.lineups, events_df, raw_shots_df
    )


def audit_match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each gold match result with the score in the shot feed."""
    catalog = Tables(spark, folder)
    return audits.audit_results(catalog.team_matches, catalog.raw("shots"))
