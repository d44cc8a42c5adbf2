"""Monitor the collector's fetch health and per-match data completeness."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfspace.frames import aggregate, project
from halfspace.operators.ordering import first_per_group
from halfspace.operators.responses import (
    FETCH_ORDER,
    LISTED_PLAYERS,
    with_response_states,
)
from halfspace.sources.scope import (
    MATCH_PARTITIONING,
    RangePartitioning,
    KeyScope,
    get_match_scope,
)
from halfspace.streaming.runner import LiveTable

_REQUEST_KEY = ["match_id", "kind", "player_id"]
_TWELVE_DAY_PARTITIONING = RangePartitioning("hour_start", 20)


def _aggregate_hourly_health(states: DataFrame) -> DataFrame:
    return aggregate(
        states,
        ["hour_start", "kind"],
        responses="count(*)",
        **{
            state: f"count_if(state = '{state}')"
            for state in ("loaded", "empty", "retry", "invalid")
        },
        throttled="count_if(status_code IN (403, 429))",
        connection_errors="count_if(status_code IS NULL)",
    )


def stream_fetch_health(responses: DataFrame, live: LiveTable) -> StreamingQuery:
    """Maintain counts of response states, throttled requests and connection errors per UTC hour and kind."""
    hour_expr = "timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600)"
    states = project(
        with_response_states(responses),
        "response_id",
        "kind",
        "state",
        "status_code",
        hour_start=hour_expr,
    )
    return live.summarize_distinct(
        states, _TWELVE_DAY_PARTITIONING, _aggregate_hourly_health
    )


def _select_completed_responses(responses: DataFrame) -> DataFrame:
    """Select the responses that complete a match request. Lineup rows include the IDs of players who played."""
    completed = project(
        with_response_states(responses.filter("kind != 'calendar'")).filter(
            "state IN ('loaded', 'empty')"
        ),
        "match_id",
        "kind",
        *FETCH_ORDER,
        player_id="if(kind = 'events', player_id, NULL)",
        players=f"if(kind = 'lineups', {LISTED_PLAYERS}, NULL)",
    )
    return project(
        completed.filter("kind != 'lineups' OR array_size(players) > 0"),
        *_REQUEST_KEY,
        *FETCH_ORDER,
        on_pitch="array_distinct(filter(players, entry -> entry.statistics.minutesPlayed > 0).player.id)",
    )


def _compute_match_readiness(completed: DataFrame) -> DataFrame:
    """Compute fetch progress and completion time for each match with a lineup. Expects one response per request."""
    expected = project(
        completed.filter("kind = 'lineups'"),
        "match_id",
        lineup_at="fetched_at",
        player_id="explode_outer(on_pitch)",
    )
    events = project(
        completed.filter("kind = 'events'"),
        "match_id",
        "player_id",
        events_at="fetched_at",
    )
    shots = project(
        completed.filter("kind = 'shots'"), "match_id", shots_at="fetched_at"
    )
    player_progress = aggregate(
        expected.join(events, ["match_id", "player_id"], "left"),
        ["match_id"],
        expected_players="count(player_id)",
        settled_players="count(events_at)",
        players_at="max(greatest(lineup_at, events_at))",
    )
    is_complete = "settled_players = expected_players AND shots_at IS NOT NULL"
    return project(
        player_progress.join(shots, "match_id", "left"),
        "match_id",
        "expected_players",
        "settled_players",
        shots_settled="shots_at IS NOT NULL",
        ready_at=f"if({is_complete}, greatest(players_at, shots_at), NULL)",
    )


def stream_match_readiness(responses: DataFrame, live: LiveTable) -> StreamingQuery:
    """Track when each match's lineup, player event and shot requests have all completed.

    A state table stores the earliest completed response per request, even if it arrives before the lineup. Each
    micro-batch recomputes only the matches it contains.
    """
    completed_stream = _select_completed_responses(responses)
    request_state = live.memory("requests", completed_stream.schema, MATCH_PARTITIONING)
    live.begin_empty(_compute_match_readiness(completed_stream).schema)

    def compute_updates(batch_df: DataFrame) -> tuple[DataFrame, KeyScope]:
        match_scope = get_match_scope(batch_df)
        combined = request_state.read(match_scope).unionByName(
            _select_completed_responses(batch_df)
        )
        request_state.upsert(
            first_per_group(combined, _REQUEST_KEY, FETCH_ORDER), match_scope
        )
        return _compute_match_readiness(request_state.read(match_scope)), match_scope

    return live.start(responses, compute_updates)
