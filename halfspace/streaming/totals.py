"""Running totals per player and per match."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfspace import schemas
from halfspace.frames import aggregate, project
from halfspace.functions.football import IS_GOAL, IS_OWN_GOAL, IS_PASS, SUCCEEDED
from halfspace.functions.numeric import exact_sum, feed_sum
from halfspace.functions.pitch import THREAT_PLACES
from halfspace.operators.actions import value_events
from halfspace.operators.calendar import with_season
from halfspace.operators.lineups import APPEARANCE_KEY
from halfspace.operators.seasons import PLAYER_SEASON
from halfspace.sources.scope import (
    MATCH_PARTITIONING,
    SEASON_PARTITIONING,
    KeyScope,
    get_match_scope,
)
from halfspace.sources.scratch import materialize
from halfspace.streaming.runner import LiveTable

_COUNT_AGGS = {
    "actions": "count(*)",
    "passes_total": f"count_if({IS_PASS})",
    "passes_completed": f"count_if({IS_PASS} AND {SUCCEEDED})",
}
_THREAT_COLUMNS = {"xt_total": "xt_delta", "xt_turnover_risk": "xt_turnover_risk"}


def _sum_season_totals(totals: DataFrame) -> DataFrame:
    threat_aggs = {name: exact_sum(name, THREAT_PLACES) for name in _THREAT_COLUMNS}
    return aggregate(
        totals,
        PLAYER_SEASON,
        **{name: f"sum({name})" for name in _COUNT_AGGS},
        **threat_aggs,
    )


def aggregate_season_threat(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute passing and threat totals per player and season, pre-aggregating by match before the calendar join."""
    threat_aggs = {
        name: exact_sum(source_col, THREAT_PLACES)
        for name, source_col in _THREAT_COLUMNS.items()
    }
    return _sum_season_totals(
        with_season(
            aggregate(
                value_events(events), APPEARANCE_KEY, **_COUNT_AGGS, **threat_aggs
            ),
            calendar,
            "left",
        )
    )


def stream_player_threat(
    events: DataFrame, calendar: DataFrame, live: LiveTable
) -> StreamingQuery:
    """Maintain passing and threat totals per player and season. Matches not in ``calendar`` get a null season."""
    match_seasons = materialize(project(calendar, "match_id", "season_id"))
    live.begin_empty(aggregate_season_threat(events, match_seasons).schema)

    def compute_updates(batch_df: DataFrame) -> tuple[DataFrame, KeyScope]:
        batch_totals = materialize(
            aggregate_season_threat(
                batch_df, get_match_scope(batch_df).only(match_seasons)
            )
        )
        player_scope = KeyScope(batch_totals, SEASON_PARTITIONING, "player_id")
        return (
            _sum_season_totals(batch_totals.unionByName(live.table.read(player_scope))),
            player_scope,
        )

    return live.start(events, compute_updates)


def _aggregate_scoreboard(shots: DataFrame) -> DataFrame:
    is_any_goal = f"({IS_GOAL} OR {IS_OWN_GOAL})"
    is_home_shot = f"is_home AND NOT {IS_OWN_GOAL}"
    is_away_shot = f"NOT is_home AND NOT {IS_OWN_GOAL}"
    return aggregate(
        shots,
        ["match_id"],
        home_goals=f"count_if({is_any_goal} AND is_home != {IS_OWN_GOAL})",
        away_goals=f"count_if({is_any_goal} AND is_home = {IS_OWN_GOAL})",
        home_shots=f"count_if({is_home_shot})",
        away_shots=f"count_if({is_away_shot})",
        home_xg=feed_sum("coalesce(xg, 0D)", is_home_shot),
        away_xg=feed_sum("coalesce(xg, 0D)", is_away_shot),
    )


def stream_scoreboard(raw_shots: DataFrame, live: LiveTable) -> StreamingQuery:
    """Maintain each match's score, shot counts and xG from deduplicated shots. Own goals count for the opponent."""
    shots = project(
        raw_shots.filter("id IS NOT NULL AND is_home IS NOT NULL"), *schemas.SHOTS.names
    )
    return live.summarize_distinct(shots, MATCH_PARTITIONING, _aggregate_scoreboard)
