"""Ingestion: merge a batch of fetched responses into the bronze tables and the ledger.

Pending requests are derived only from the ledger and the stored rows, so any batch can be replayed at any time.
Each step writes its table atomically and records its run in the table metadata. A restarted run skips completed
steps and produces the same tables as an uninterrupted run.
"""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfspace import schemas
from halfspace.frames import (
    aggregate,
    conform_to_schema,
    with_column_exprs,
    project,
    union_all,
)
from halfspace.operators.actions import SHORT_VALUES
from halfspace.operators.calendar import (
    accepted_matches,
    current_calendar,
    upsert_calendar,
)
from halfspace.operators.ledger import (
    ledger_from_files,
    pending_lineups,
    pending_player_events,
    pending_shot_matches,
)
from halfspace.operators.lineups import new_lineups
from halfspace.operators.open_columns import items_with_leaves, with_open_columns
from halfspace.operators.packing import packed, unpacked
from halfspace.operators.responses import (
    EVENTS,
    SHOTS,
    Feed,
    event_rows,
    items,
    select_response_per_request,
    shot_rows,
)
from halfspace.operators.skew import HotKeys
from halfspace.plans.lake import RAW_TABLES, Bronze
from halfspace.sources.export import Export
from halfspace.sources.scope import (
    MATCH_PARTITIONING,
    SEASON_PARTITIONING,
    RangePartitioning,
    KeyScope,
    CopartitionedJoin,
    get_match_scope,
)
from halfspace.sources.scratch import materialize
from halfspace.sources.table import Table

BRONZE_TABLES = (*RAW_TABLES, "ledger")
LEDGER_KEY = ("kind", "match_id", "player_id")

_ROW_PARSERS = {EVENTS.kind: event_rows, SHOTS.kind: shot_rows}
_PENDING_REQUEST_FINDERS = {
    EVENTS.kind: pending_player_events,
    SHOTS.kind: pending_shot_matches,
}

# Estimated memory footprint of a response, as an equivalent number of rows.
_RESPONSE_SIZE = "1 + coalesce(octet_length(body), 0) DIV 100"


def init_from_export(
    export: Export,
    bronze: Bronze,
    tables: Collection[str] = BRONZE_TABLES,
    copy: bool = False,
) -> None:
    """Initialize the bronze tables from the collector's export.

    Raw data is referenced in place unless ``copy`` is set, which rewrites it into partitions. Tables missing from the
    export start empty, and existing tables are left unchanged.
    """
    for name in tables:
        table = bronze.tables[name]
        source = f"raw_{name}" if name in RAW_TABLES else "stored_files"
        if table.exists() or not export.has(source):
            continue
        if name not in RAW_TABLES:
            table.replace(
                project(ledger_from_files(export.read(source)), *LEDGER_KEY, "state")
            )
        elif copy:
            table.replace(export.read(source, extra_columns=True))
        else:
            table.adopt(export.path(source))


def fingerprint_batch(responses: DataFrame) -> str:
    """Derive a deterministic batch ID from the response IDs, ignoring order and duplicates."""
    response_ids = project(responses, "response_id").distinct()
    count, digest = response_ids.selectExpr(
        "count(*)", "hex(coalesce(bit_xor(xxhash64(response_id)), 0))"
    ).first()
    return f"{count}-{digest}"


def _select_pending_responses(
    responses: DataFrame,
    feed: Feed,
    pending: DataFrame,
    existing: DataFrame,
    partitioning: RangePartitioning | None,
) -> DataFrame:
    """Select the response that completes each request in ``pending`` but not in ``existing``.

    A large batch is shuffled only once, as compressed text, into its output partitions and gains a ``_range`` column.
    A batch with a hot request key uses the regular path, which deduplicates responses in each task before the shuffle.
    """
    keys = list(feed.request_keys)
    feed_responses = responses.filter(feed.is_request)
    request_sizes = aggregate(feed_responses, keys, size=f"sum({_RESPONSE_SIZE})")
    copartitioned = partitioning and CopartitionedJoin(
        feed_responses, partitioning, keys, _RESPONSE_SIZE
    )
    if (
        not copartitioned
        or not copartitioned.is_bundled
        or HotKeys.among(request_sizes, keys, "size")
    ):
        return (
            select_response_per_request(responses, feed)
            .join(pending, keys, "semi")
            .join(existing, keys, "anti")
        )
    selected_responses = select_response_per_request(
        copartitioned.place(feed_responses), feed, copartitioned.key
    )
    return copartitioned.join(
        copartitioned.join(selected_responses, project(pending, *keys), "semi"),
        existing,
        "anti",
    )


def _parse_response_items(
    table: Table, selected_responses: DataFrame, feed: Feed, all_fields: bool
) -> DataFrame:
    """Parse the selected event or shot responses into rows with the declared fields, or every field if requested."""
    if all_fields:
        return with_open_columns(
            _ROW_PARSERS[feed.kind](
                items_with_leaves(selected_responses, feed), "leaves"
            ),
            table.read(),
        )
    if "_range" in selected_responses.columns:
        return _ROW_PARSERS[feed.kind](items(selected_responses, feed), "_range")
    packed_df = packed(
        _ROW_PARSERS[feed.kind](items(selected_responses, feed)), SHORT_VALUES
    )
    return unpacked(table.arrange(packed_df), SHORT_VALUES)


def append_new_request_rows(
    table: Table, responses: DataFrame, feed: Feed, all_fields: bool = False
) -> None:
    """Append rows for requests not yet in ``table``, without checking the lineups or the ledger."""
    existing = project(
        table.read(get_match_scope(responses)), *feed.request_keys
    ).distinct()
    new_responses = select_response_per_request(responses, feed).join(
        existing, list(feed.request_keys), "anti"
    )
    table.append(_parse_response_items(table, new_responses, feed, all_fields))


def upsert_ledger(
    bronze: Bronze, entries: DataFrame, feeds: Collection[Feed], metadata: dict
) -> None:
    """Upsert ``entries`` into the ledger and mark it as up to date with the current table versions of ``feeds``."""
    versions = {feed.kind: bronze.tables[feed.kind].version for feed in feeds}
    entries = conform_to_schema(entries, schemas.LEDGER)
    bronze.ledger.upsert(
        entries,
        KeyScope(entries, MATCH_PARTITIONING, "kind", "player_id"),
        metadata | versions,
    )


class BatchIngestion:
    """Steps for merging one batch of ``responses`` into ``bronze``. Each step depends on the previous ones.

    With ``all_fields``, events and shots keep every feed field, and their schemas evolve to include new fields.
    """

    def __init__(
        self,
        responses: DataFrame,
        bronze: Bronze,
        batch_id: str | None = None,
        all_fields: bool = False,
    ) -> None:
        self.responses = responses
        self.bronze = bronze
        self.batch_id = batch_id or fingerprint_batch(responses)
        self.all_fields = all_fields

    def calendar(self) -> None:
        """Upsert matches from the calendar pages accepted by each season's scan.

        Adopted or imported data may contain duplicate matches, so the next batch rewrites the whole calendar.
        """
        table = self.bronze.calendar
        metadata = {"batch": self.batch_id}
        last_batch_id = table.notes.get("batch")
        next_version = table.version + 1
        if last_batch_id == self.batch_id:
            return
        existing = table.read()
        updates = accepted_matches(existing, self.responses)
        if last_batch_id is None:
            table.replace(
                upsert_calendar(current_calendar(existing), updates, next_version),
                metadata,
            )
        else:
            updates = materialize(updates)
            existing = table.read(get_match_scope(updates))
            upsert_scope = KeyScope(
                union_all([existing, updates]), SEASON_PARTITIONING, "match_id"
            )
            table.upsert(
                upsert_calendar(existing, updates, next_version), upsert_scope, metadata
            )

    def lineups(self) -> None:
        """Append lineups for finished matches that have none. Existing lineups are never updated."""
        table = self.bronze.lineups
        if table.notes.get("run") != self._run:
            pending = pending_lineups(
                self.bronze.calendar.read(self._matches), table.read(self._matches)
            )
            table.append(new_lineups(self.responses, pending), {"run": self._run})

    def settle(self, *feeds: Feed) -> None:
        """Write the rows for each feed's pending requests, and only then record their outcomes in the ledger.

        Actions are loaded once per match for every player who played, and shots once per match with a lineup.
        """
        ledger = self.bronze.ledger
        if feeds := [
            feed for feed in feeds if ledger.notes.get(f"{feed.kind}_run") != self._run
        ]:
            entries = union_all([self._store(feed) for feed in feeds])
            upsert_ledger(
                self.bronze,
                entries,
                feeds,
                {f"{feed.kind}_run": self._run for feed in feeds},
            )

    @cached_property
    def _run(self) -> int:
        """The calendar version, used as the run ID because every run writes the calendar first and restarts skip it."""
        return self.bronze.calendar.version

    @cached_property
    def _matches(self) -> KeyScope:
        return get_match_scope(self.responses)

    def _store(self, feed: Feed) -> DataFrame:
        """Append rows for pending requests, unless this run already did, and return the new ledger entries."""
        table = self.bronze.tables[feed.kind]
        keys = list(feed.request_keys)
        already_written = table.notes.get("run") == self._run
        unrecorded = materialize(
            self._unrecorded_requests(feed, table, table.version - already_written)
        )
        pending = _PENDING_REQUEST_FINDERS[feed.kind](
            self.bronze.lineups.read(self._matches),
            self.bronze.ledger.read(self._matches),
        )
        selected_responses = materialize(
            _select_pending_responses(
                self.responses, feed, pending, unrecorded, table.ranges
            ).drop("body")
        )
        if not already_written:
            table.append(
                _parse_response_items(table, selected_responses, feed, self.all_fields),
                {"run": self._run},
            )
        batch_entries = project(selected_responses, *keys, "state").withColumn(
            "batch_id", lit(self.batch_id)
        )
        return with_column_exprs(
            union_all([batch_entries, with_column_exprs(unrecorded, state="'loaded'")]),
            kind=f"'{feed.kind}'",
        )

    def _unrecorded_requests(self, feed: Feed, table: Table, version: int) -> DataFrame:
        """Find requests with rows from an adopted table or interrupted run that the ledger has not marked as loaded.

        Only rows written after the version recorded in the ledger are scanned, and usually there are none.
        """
        new_rows = table.read(
            after=self.bronze.ledger.notes.get(feed.kind, 0), version=version
        )
        recorded = self.bronze.ledger.read().filter(
            f"kind = '{feed.kind}' AND state = 'loaded'"
        )
        return (
            project(new_rows, *feed.request_keys)
            .distinct()
            .join(recorded, list(feed.request_keys), "anti")
        )


def run_bronze(
    responses: DataFrame,
    folder: str,
    batch_id: str | None = None,
    all_fields: bool = False,
) -> str:
    """Merge ``responses`` into the bronze tables in ``folder`` and return the batch ID."""
    ingestion = BatchIngestion(
        responses, Bronze(responses.sparkSession, folder), batch_id, all_fields
    )
    ingestion.calendar()
    ingestion.lineups()
    ingestion.settle(EVENTS, SHOTS)
    return ingestion.batch_id
