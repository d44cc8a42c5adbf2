"""Streaming ingestion of the calendar and player actions directly from API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfspace import schemas
from halfspace.frames import with_column_exprs, project
from halfspace.operators.ordering import max_row_per_key
from halfspace.operators.responses import (
    CALENDAR,
    EVENTS,
    LINEAGE_COLUMNS,
    calendar_rows,
    items,
    select_response_per_request,
    with_parsed_documents,
)
from halfspace.sources.scope import MATCH_PARTITIONING, KeyScope, get_match_scope
from halfspace.sources.scratch import materialize
from halfspace.streaming.runner import LiveTable


def stream_calendar(
    responses: DataFrame, calendar: DataFrame, live: LiveTable
) -> StreamingQuery:
    """Maintain one row per match from its most recently fetched listing, seeding the table from ``calendar``."""
    if not live.table.exists():
        live.table.replace(
            with_column_exprs(
                calendar, response_id="bigint(NULL)", fetched_at="timestamp(NULL)"
            )
        )
    pages_df = with_parsed_documents(responses.filter(CALENDAR.is_request))
    listings_df = calendar_rows(items(pages_df, CALENDAR), "fetched_at").filter(
        "match_id IS NOT NULL"
    )
    latest_df = max_row_per_key(
        listings_df, ["match_id"], ["fetched_at", *LINEAGE_COLUMNS]
    )

    def compute_updates(batch_df: DataFrame) -> tuple[DataFrame, KeyScope]:
        updates_df = materialize(batch_df)
        return updates_df, get_match_scope(updates_df)

    return live.start(
        project(latest_df, *schemas.CALENDAR.names, "response_id", "fetched_at"),
        compute_updates,
    )


def _parse_breakdowns(documents_df: DataFrame) -> DataFrame:
    fields_sql = ", ".join(
        f"item.{path} AS {name}" for name, path in EVENTS.fields.items()
    )
    action_struct = (
        f"struct(n AS item_no, category.key AS event_category, {fields_sql})"
    )
    category_lambda = (
        f"category -> transform(category.value, (item, n) -> {action_struct})"
    )
    actions_expr = f"flatten(array_compact(transform(map_entries({EVENTS.item_lists()}), {category_lambda})))"
    return project(
        documents_df,
        *EVENTS.request_keys,
        "fetched_at",
        "response_id",
        actions=actions_expr,
    )


def stream_events(responses: DataFrame, live: LiveTable) -> StreamingQuery:
    """Maintain each player's actions per match from the earliest fetched response that does not need a retry.

    The table has one row per match and player, with the actions in an array that :func:`read_landed_events` explodes.
    This lets a late-arriving earlier response replace the actions atomically, even when it contains no actions.
    """
    join_keys = list(EVENTS.request_keys)
    live.begin_empty(_parse_breakdowns(with_parsed_documents(responses)).schema)

    def compute_updates(batch_df: DataFrame) -> tuple[DataFrame, KeyScope]:
        existing_df = project(
            live.table.read(get_match_scope(batch_df)),
            *join_keys,
            stored="struct(fetched_at, response_id)",
        )
        candidates_df = (
            select_response_per_request(batch_df, EVENTS)
            .filter("state != 'retry'")
            .join(existing_df, join_keys, "left")
        )
        updates_df = materialize(
            _parse_breakdowns(
                candidates_df.filter(
                    "stored IS NULL OR struct(fetched_at, response_id) < stored"
                )
            )
        )
        return updates_df, KeyScope(updates_df, MATCH_PARTITIONING, "player_id")

    return live.start(responses, compute_updates)


def read_landed_events(live: LiveTable) -> DataFrame:
    """Read the table written by :func:`stream_events`, exploded to one row per action."""
    return project(
        project(live.table.read(), "*", "inline(actions)"),
        *LINEAGE_COLUMNS,
        *schemas.EVENTS.names,
    )
