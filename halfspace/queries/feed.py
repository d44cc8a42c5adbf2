"""Queries for inspecting fetched responses and finding the collector's pending requests."""

from pyspark.sql import DataFrame, SparkSession

from halfspace.operators import calendar, fields, ledger, responses
from halfspace.queries.tables import Tables


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each response as containing rows, confirmed empty, needing a retry or malformed."""
    return responses.classify_responses(Tables(spark, folder).responses)


def parse_calendar_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse matches from all valid calendar pages."""
    return responses.parse_calendar(Tables(spark, folder).responses)


def parse_lineup_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse players from all valid lineup responses."""
    return responses.parse_lineups(Tables(spark, folder).responses)


def parse_event_responses(
    spark: SparkSession, folder: str, categories: list[str] | None = None
) -> DataFrame:
    """Parse actions from all valid player-match event responses."""
    return responses.parse_events(Tables(spark, folder).responses, categories)


def parse_shot_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse shots from all valid shot map responses."""
    return responses.parse_shots(Tables(spark, folder).responses)


def flatten_shot_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each fetched shot into one row per field, excluding noise fields."""
    return fields.flatten_fields(Tables(spark, folder).responses).drop("list_name")


def feed_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the feed's observed schema and schema drift: each field's types, frequency and first occurrence."""
    return fields.field_census(Tables(spark, folder).responses)


def current_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored calendar, deduplicated to one row per match."""
    return Tables(spark, folder).calendar


def resume_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the round from which each season's calendar scan must resume."""
    catalog = Tables(spark, folder)
    return calendar.resume_rounds(catalog.raw("calendar"), catalog.responses)


def accepted_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetched calendar pages that each season's scan accepts before it stops."""
    catalog = Tables(spark, folder)
    return calendar.accepted_rounds(catalog.raw("calendar"), catalog.responses)


def ledger_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the ledger of completed requests from the store's data and marker file names."""
    return ledger.ledger_from_files(Tables(spark, folder).export.read("stored_files"))


def pending_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the finished matches whose lineups still need to be fetched."""
    catalog = Tables(spark, folder)
    return ledger.pending_lineups(catalog.calendar, catalog.raw("lineups"))


def pending_player_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player-match pairs whose actions still need to be fetched."""
    catalog = Tables(spark, folder)
    return ledger.pending_player_events(catalog.raw("lineups"), catalog.ledger)


def pending_shot_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matches whose shot maps still need to be fetched."""
    catalog = Tables(spark, folder)
    return ledger.pending_shot_matches(catalog.raw("lineups"), catalog.ledger)


def backfill_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matches for a full backfill: each season's finished matches up to the first round with none."""
    return calendar.backfill_matches(Tables(spark, folder).calendar)
