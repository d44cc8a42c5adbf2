"""Queries that replay stored rows through a streaming job in micro-batches and return the sink table."""

from pyspark.sql import DataFrame, SparkSession

from halfspace.queries.tables import Tables
from halfspace.sources.scratch import new_scratch_path
from halfspace.streaming import landing, monitoring, totals
from halfspace.streaming.runner import LiveTable, replay_as_stream


def _prepare_stream(spark: SparkSession, folder: str) -> tuple[Tables, LiveTable]:
    return Tables(spark, folder), LiveTable(spark, new_scratch_path(spark, "live"))


def stream_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest actions from a stream of responses, keeping one batch per match and player."""
    catalog, sink = _prepare_stream(spark, folder)
    landing.stream_events(replay_as_stream(catalog.responses), sink).awaitTermination()
    return landing.read_landed_events(sink)


def stream_calendar_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of calendar pages and return the updated calendar."""
    catalog, sink = _prepare_stream(spark, folder)
    landing.stream_calendar(
        replay_as_stream(catalog.responses), catalog.calendar, sink
    ).awaitTermination()
    return sink.table.read()


def stream_player_threat(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a stream of actions into running expected threat (xT) and passing totals per player and season."""
    catalog, sink = _prepare_stream(spark, folder)
    totals.stream_player_threat(
        replay_as_stream(catalog.raw("events")), catalog.calendar, sink
    ).awaitTermination()
    return sink.table.read()


def stream_match_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a stream of shots into each match's running score, shot counts and expected goals (xG)."""
    catalog, sink = _prepare_stream(spark, folder)
    totals.stream_scoreboard(
        replay_as_stream(catalog.raw("shots")), sink
    ).awaitTermination()
    return sink.table.read()


def stream_match_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time by which each match's lineup, actions and shots had all been received."""
    catalog, sink = _prepare_stream(spark, folder)
    monitoring.stream_match_readiness(
        replay_as_stream(catalog.responses), sink
    ).awaitTermination()
    return sink.table.read()


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the collector's response volume, failures and throttling by hour."""
    catalog, sink = _prepare_stream(spark, folder)
    monitoring.stream_fetch_health(
        replay_as_stream(catalog.responses), sink
    ).awaitTermination()
    return sink.table.read()
