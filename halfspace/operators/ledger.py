"""Track which feed requests are complete and which are still pending for the collector."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.functions.football import HAS_ENDED
from halfspace.operators.responses import EVENTS, SHOTS, Feed

# Path patterns for the data files and empty-response markers of a file-per-request store.
_EVENTS_FILE_PATTERN = r"events/match_[0-9]+_player_[0-9]+\.(parquet|empty)"
_SHOTS_FILE_PATTERN = r"shots/match_[0-9]+(_shots\.parquet|\.empty)"


def ledger_from_files(stored_files: DataFrame) -> DataFrame:
    """Rebuild the ledger of completed requests from file names, skipping unrecognized names and IDs over 64 bits."""
    stem = "substring_index(file_path, '.', 1)"
    requests = with_column_exprs(
        stored_files.filter(
            col("file_path").rlike(
                rf"\A({_EVENTS_FILE_PATTERN}|{_SHOTS_FILE_PATTERN})\z"
            )
        ),
        kind="substring_index(file_path, '/', 1)",
        match_id=f"try_cast(substring_index(substring_index({stem}, '_', 2), '_', -1) AS BIGINT)",
        player_id=f"if(contains(file_path, 'player'), try_cast(substring_index({stem}, '_', -1) AS BIGINT), NULL)",
    )
    return aggregate(
        requests.filter(f"({EVENTS.is_request}) OR ({SHOTS.is_request})"),
        ["kind", "match_id", "player_id"],
        state="if(bool_or(endswith(file_path, '.parquet')), 'loaded', 'empty')",
        size_bytes="sum(size_bytes)",
        settled_at="min(modified_at)",
    )


def filter_pending_requests(
    requests: DataFrame, ledger: DataFrame, feed: Feed
) -> DataFrame:
    """Return the ``requests`` that are not marked 'loaded' or 'empty' in the ledger."""
    completed = ledger.filter(f"kind = '{feed.kind}' AND state IN ('loaded', 'empty')")
    return requests.join(completed, list(feed.request_keys), "anti")


def pending_lineups(calendar: DataFrame, raw_lineups: DataFrame) -> DataFrame:
    """Return ended matches that have no stored lineup rows."""
    ended = project(calendar.filter(HAS_ENDED), "match_id", "season_id", "round")
    return ended.join(project(raw_lineups, "match_id").distinct(), "match_id", "anti")


def pending_player_events(raw_lineups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return player appearances with minutes played whose events have not been fetched."""
    appearances = raw_lineups.filter("minutes_played > 0")
    return filter_pending_requests(
        aggregate(
            appearances, EVENTS.request_keys, minutes_played="max(minutes_played)"
        ),
        ledger,
        EVENTS,
    )


def pending_shot_matches(raw_lineups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return matches that have a lineup but whose shot map has not been fetched."""
    return filter_pending_requests(
        aggregate(raw_lineups, SHOTS.request_keys, round="max(round)"), ledger, SHOTS
    )
