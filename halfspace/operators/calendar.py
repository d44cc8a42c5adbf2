"""Maintain the match calendar and determine where a feed scan resumes and which pages it accepts.

Window functions here run over a season's rounds rather than its matches, so they stay small even for a large season.
"""

from pyspark.sql import DataFrame

from halfspace import schemas
from halfspace.frames import aggregate, with_column_exprs, project, union_all
from halfspace.functions.football import HAS_ENDED
from halfspace.operators.ordering import max_row_per_key
from halfspace.operators.responses import (
    CALENDAR,
    calendar_rows,
    items,
    with_response_states,
)

FIRST_ROUND = 1

_LISTING_PRECEDENCE = (
    "round",
    "start_timestamp",
    "status",
    "home_team",
    "away_team",
    "season_id",
)
_LISTING = f"struct({', '.join(schemas.CALENDAR.names)})"
_ROUND_WINDOW = "PARTITION BY season_id ORDER BY round"


def current_calendar(raw_calendar: DataFrame) -> DataFrame:
    """Keep one complete row per match, preferring the highest round, so that joins to the calendar never fan out."""
    # Select match_id from the struct rather than the grouping key. This forces a later join to shuffle the calendar,
    # and Spark only splits a hot match's skewed partition when both sides are shuffled.
    latest_expr = f"max(struct({', '.join(dict.fromkeys([*_LISTING_PRECEDENCE, *raw_calendar.columns]))}))"
    listings = aggregate(
        raw_calendar.filter("match_id IS NOT NULL"), ["match_id"], listing=latest_expr
    )
    return listings.selectExpr(*(f"listing.{name}" for name in raw_calendar.columns))


def with_season(df: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``season_id`` from the calendar if the column is missing. ``how="left"`` keeps unknown matches."""
    if "season_id" in df.columns:
        return df if how == "left" else df.filter("season_id IS NOT NULL")
    return df.join(project(calendar, "match_id", "season_id"), "match_id", how)


def resume_rounds(raw_calendar: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the round at which each season's scan resumes: the lowest with a match that has not ended.

    A season found only in ``responses`` starts at the first round. A season whose matches have all ended gets null.
    """
    stored = project(
        raw_calendar,
        "season_id",
        is_stored="true",
        pending_round=f"if({HAS_ENDED}, NULL, round)",
    )
    return aggregate(
        union_all([stored, project(responses, "season_id")]),
        ["season_id"],
        resume_round=f"if(bool_or(is_stored), min(pending_round), {FIRST_ROUND})",
        pending_rows="count(pending_round)",
    )


def _accepted_pages(raw_calendar: DataFrame, responses: DataFrame) -> DataFrame:
    calendar_responses = responses.filter(CALENDAR.is_request)
    pages = with_response_states(
        max_row_per_key(
            calendar_responses, ["season_id", "round"], ["fetched_at", "response_id"]
        )
    )
    is_future = """fixture.status.description <=> 'Not started'
        AND (fixture.startTimestamp > unix_seconds(fetched_at)) IS NOT FALSE"""
    pages = with_column_exprs(
        pages.filter("state = 'loaded'"),
        all_future=f"forall({CALENDAR.item_lists()}.events, fixture -> {is_future})",
    )
    scanned = with_column_exprs(
        pages.join(resume_rounds(raw_calendar, calendar_responses), "season_id").filter(
            "round >= resume_round"
        ),
        gaps=f"1L + round - resume_round - row_number() OVER ({_ROUND_WINDOW})",
        last_round="min(if(all_future AND round > resume_round, round, NULL)) OVER (PARTITION BY season_id)",
    )
    return scanned.filter("gaps = 0 AND (last_round IS NULL OR round <= last_round)")


def accepted_rounds(raw_calendar: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the calendar pages accepted by each season's scan, based on the latest response for each round.

    The scan takes consecutive rounds from the resume round. It stops before a round that is missing, failed or
    empty, or after the first subsequent round whose matches are all in the future.
    """
    pages = _accepted_pages(raw_calendar, responses)
    return project(
        pages,
        "season_id",
        "round",
        "response_id",
        "item_count AS listed_matches",
        "all_future",
    )


def accepted_matches(raw_calendar: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each match on the accepted pages with its fetch time, keeping the last listing in its highest round."""
    listings = calendar_rows(
        items(_accepted_pages(raw_calendar, responses), CALENDAR), "fetched_at"
    )
    latest = max_row_per_key(
        listings.filter("match_id IS NOT NULL"),
        ["match_id"],
        ["round", "response_id", "item_no"],
    )
    return project(latest, *schemas.CALENDAR.names, "fetched_at")


def upsert_calendar(calendar: DataFrame, updates: DataFrame, version: int) -> DataFrame:
    """Upsert ``updates`` into the calendar, replacing entire rows unless the stored row was fetched later.

    Both inputs must have one row per match. ``row_source`` is 'kept', 'inserted' or 'replaced'. ``changed_in`` is set
    to ``version`` for new or changed rows.
    """
    calendar = with_column_exprs(
        calendar,
        **dict.fromkeys({"changed_in", "fetched_at"} - set(calendar.columns), "NULL"),
    )
    stored = project(
        calendar, "match_id", "changed_in", stored=_LISTING, stored_at="fetched_at"
    )
    joined = stored.join(
        project(updates, "match_id", "fetched_at", fetched=_LISTING), "match_id", "full"
    )
    joined = with_column_exprs(
        joined, fetched="if(fetched_at < stored_at, NULL, fetched)"
    )
    return project(
        with_column_exprs(joined, listing="coalesce(fetched, stored)"),
        "listing.*",
        row_source="CASE WHEN fetched IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted' ELSE 'replaced' END",
        fetched_at="greatest(fetched_at, stored_at)",
        changed_in=f"if(listing <=> stored, coalesce(changed_in, {version - 1}L), {version}L)",
    )


def backfill_matches(calendar: DataFrame, first_round: int = FIRST_ROUND) -> DataFrame:
    """Return each season's ended matches from ``first_round`` up to ``stop_round``, the first round without any."""
    ended = calendar.filter(f"{HAS_ENDED} AND round >= {int(first_round)}")
    rounds = with_column_exprs(
        project(ended, "season_id", "round").distinct(),
        expected=f"{int(first_round)} - 1 + row_number() OVER ({_ROUND_WINDOW})",
    )
    consecutive = with_column_exprs(
        rounds.filter("round = expected"),
        stop_round="max(round) OVER (PARTITION BY season_id) + 1",
    )
    return project(
        ended.join(consecutive, ["season_id", "round"]),
        "match_id",
        "season_id",
        "round",
        "stop_round",
    )
