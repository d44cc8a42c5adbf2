"""Import single-machine collector stores, which have one file per request, into the bronze tables."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfspace import schemas
from halfspace.frames import (
    aggregate,
    conform_to_schema,
    join_null_safe,
    project,
    union_all,
)
from halfspace.operators.fields import with_declared_names
from halfspace.operators.ledger import ledger_from_files
from halfspace.operators.open_columns import columns_as_leaves, with_open_columns
from halfspace.operators.responses import EVENTS, LINEUPS, SHOTS, Feed
from halfspace.plans.bronze import LEDGER_KEY, upsert_ledger
from halfspace.plans.lake import Bronze
from halfspace.sources.drifting import (
    list_files,
    scan_union_by_name,
    scan_files_by_schema,
)
from halfspace.sources.scope import get_match_scope
from halfspace.sources.scratch import materialize
from halfspace.sources.table import Table


class Store(NamedTuple):
    """Paths to one season's calendar and lineups files, and to its event and shot folders of data and marker files."""

    season_id: int
    calendar: str
    lineups: str
    events: str
    shots: str


def _import_new_stores(
    table: Table,
    stores: Sequence[Store],
    import_fn: Callable[[list[Store], dict], None],
) -> None:
    """Call ``import_fn`` with any stores not yet imported into ``table`` and the metadata that marks them as imported.

    The last batch ID is cleared so that the next ingestion starts a new run and deduplicates the imported calendar.
    """
    imported_seasons = table.notes.get("imported", [])
    if new_stores := [
        store for store in stores if store.season_id not in imported_seasons
    ]:
        import_fn(
            new_stores,
            {
                "imported": imported_seasons
                + [store.season_id for store in new_stores],
                "batch": None,
            },
        )


def _append_imported_rows(
    table: Table, schema: StructType, dfs: Iterable[DataFrame], metadata: dict
) -> None:
    """Append ``dfs`` to ``table``, giving undeclared columns the same names and types as response ingestion would."""
    dfs = [conform_to_schema(df, schema) for df in dfs]
    if all(df.columns == schema.names for df in dfs):
        table.append(union_all(dfs), metadata)
    else:
        with_leaves = union_all(columns_as_leaves(df, schema.names) for df in dfs)
        table.append(with_open_columns(with_leaves, table.read()), metadata)


def _find_completed_requests(
    bronze: Bronze, feed: Feed, stores: Sequence[Store]
) -> DataFrame:
    """Find the requests for ``feed`` that have a marker file in ``stores`` or rows not yet recorded in the ledger."""
    markers = list_files(
        bronze.spark, [getattr(store, feed.kind) for store in stores], ".empty"
    )
    marker_paths = project(
        markers, file_path=f"concat('{feed.kind}/', substring_index(path, '/', -1))"
    )
    new_rows = bronze.tables[feed.kind].read(
        after=bronze.ledger.notes.get(feed.kind, 0)
    )
    loaded = project(
        new_rows, *feed.request_keys, kind=f"'{feed.kind}'", state="'loaded'"
    )
    return union_all(
        [
            ledger_from_files(conform_to_schema(marker_paths, schemas.STORED_FILES)),
            loaded,
        ]
    )


def import_stores(spark: SparkSession, stores: Sequence[Store], folder: str) -> Bronze:
    """Import the seasons in ``stores`` into the bronze tables in ``folder``. Source files are not modified.

    Files may use the feed's original field names, nested or dotted, and may differ in columns and numeric types.
    Each table tracks its imported seasons, so repeating or restarting an import creates no duplicates. The ledger is
    written last: a request is 'loaded' if it has rows, or 'empty' if it only has a marker file.
    """
    if len({store.season_id for store in stores}) < len(stores):
        raise ValueError("two stores have the same season_id")
    bronze = Bronze(spark, folder)

    def import_calendars(new_stores: list[Store], metadata: dict) -> None:
        dfs = scan_files_by_schema(
            spark,
            {store.season_id: store.calendar for store in new_stores},
            "season_id",
        )
        _append_imported_rows(bronze.calendar, schemas.CALENDAR, dfs, metadata)

    def import_lineups(new_stores: list[Store], metadata: dict) -> None:
        dfs = scan_files_by_schema(
            spark, {store.season_id: store.lineups for store in new_stores}
        )
        _append_imported_rows(
            bronze.lineups,
            schemas.LINEUPS,
            (with_declared_names(df, LINEUPS) for df in dfs),
            metadata,
        )

    def import_events(new_stores: list[Store], metadata: dict) -> None:
        df = scan_union_by_name(
            spark,
            *(store.events for store in new_stores),
            if_empty=schemas.EVENTS,
            in_tasks=True,
        )
        _append_imported_rows(
            bronze.events, schemas.EVENTS, [with_declared_names(df, EVENTS)], metadata
        )

    def import_shots(new_stores: list[Store], metadata: dict) -> None:
        df = scan_union_by_name(
            spark,
            *(store.shots for store in new_stores),
            if_empty=schemas.SHOTS,
            in_tasks=True,
        )
        _append_imported_rows(
            bronze.shots, schemas.SHOTS, [with_declared_names(df, SHOTS)], metadata
        )

    def update_ledger(new_stores: list[Store], metadata: dict) -> None:
        requests = union_all(
            _find_completed_requests(bronze, feed, new_stores)
            for feed in (EVENTS, SHOTS)
        )
        entries = materialize(
            aggregate(
                requests,
                LEDGER_KEY,
                state="if(bool_or(state = 'loaded'), 'loaded', 'empty')",
            )
        )
        already_loaded = project(
            bronze.ledger.read(get_match_scope(entries)).filter("state = 'loaded'"),
            *LEDGER_KEY,
        )
        upsert_ledger(
            bronze,
            join_null_safe(entries, already_loaded, LEDGER_KEY, "anti"),
            (EVENTS, SHOTS),
            metadata,
        )

    for table, import_fn in zip(
        bronze.tables.values(),
        (import_calendars, import_lineups, import_events, import_shots, update_ledger),
        strict=True,
    ):
        _import_new_stores(table, stores, import_fn)
    return bronze
