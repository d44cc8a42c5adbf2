"""Input tables for queries, read from a lake when up to date and computed on demand otherwise."""

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from halfspace.frames import project
from halfspace.operators.actions import value_events, with_adjusted_value
from halfspace.operators.calendar import current_calendar
from halfspace.operators.ledger import ledger_from_files
from halfspace.operators.lineups import clean_lineups
from halfspace.operators.matches import player_match, team_match
from halfspace.operators.percentiles import (
    filter_eligible_players,
    compute_scouting_percentiles,
)
from halfspace.operators.profiles import (
    finishing_profiles,
    player_identity,
    xt_profiles,
)
from halfspace.operators.seasons import player_season
from halfspace.operators.shots import clean_shots
from halfspace.plans.bronze import BRONZE_TABLES, init_from_export
from halfspace.plans.lake import SOURCE_VERSIONS_KEY, Bronze, Lake
from halfspace.sources.export import EXPORTED_TABLES, Export
from halfspace.sources.files import HadoopPath
from halfspace.sources.scope import get_match_scope
from halfspace.sources.scratch import materialize, new_scratch_path
from halfspace.sources.table import Table


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory for write-once results."""
    return Lake(spark, new_scratch_path(spark, "lake"), partitioned=False)


def create_lake_from_export(
    spark: SparkSession, folder: str, table_names: Collection[str] = BRONZE_TABLES
) -> Lake:
    """Create a lake in the shared scratch directory and seed the given bronze tables from an export."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    init_from_export(Export(spark, str(folder)), lake.bronze, table_names)
    return lake


class Tables:
    """Lazy access to every layer's tables for one export folder or lake.

    Persisted tables that are stale relative to the raw tables are ignored unless ``as_written`` is set, e.g. by audits.
    """

    def __init__(
        self, spark: SparkSession, folder: str, as_written: bool = False
    ) -> None:
        self._as_written = as_written
        self.export = Export(spark, str(folder))
        self.is_lake = HadoopPath(spark, f"{folder}/bronze").exists()
        self._bronze = Bronze(spark, f"{folder}/bronze")

    def raw(self, name: str, extra_columns: bool = False) -> DataFrame:
        """Read the bronze table 'calendar', 'lineups', 'events' or 'shots', with only declared columns by default."""
        if not self.is_lake:
            return self.export.read(f"raw_{name}", extra_columns)
        df = self._bronze.tables[name].read()
        return (
            df if extra_columns else project(df, *EXPORTED_TABLES[f"raw_{name}"].names)
        )

    def _written(self, relative_path: str) -> DataFrame | None:
        if not self.is_lake:
            return None
        table = Table(self.export.spark, f"{self.export.folder}/{relative_path}")
        is_usable = (
            table.exists()
            if self._as_written
            else table.notes.get(SOURCE_VERSIONS_KEY) == self._bronze.versions()
        )
        return table.read() if is_usable else None

    def player_matches_of(
        self, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the player-match rows selected by ``filter_fn``, which must use only lineup columns.

        The filter is pushed down to the lineups, so action values are computed only for the selected matches.
        """
        if persisted_df := self._written("gold/player_match"):
            return filter_fn(persisted_df)
        lineups_df = materialize(filter_fn(self.lineups))
        match_scope = get_match_scope(lineups_df)
        events_df, raw_shots_df = (
            match_scope.only(self.raw(name)) for name in ("events", "shots")
        )
        return player_match(
            lineups_df, value_events(events_df), clean_shots(raw_shots_df)
        )

    @cached_property
    def responses(self) -> DataFrame:
        return self.export.read("api_responses")

    @cached_property
    def ledger(self) -> DataFrame:
        return (
            self._bronze.ledger.read()
            if self.is_lake
            else ledger_from_files(self.export.read("stored_files"))
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return current_calendar(self.raw("calendar"))

    @cached_property
    def lineups(self) -> DataFrame:
        return self._written("silver/lineups") or clean_lineups(
            self.raw("lineups"), self.calendar
        )

    @cached_property
    def shots(self) -> DataFrame:
        return self._written("silver/shots") or clean_shots(self.raw("shots"))

    @cached_property
    def valued_events(self) -> DataFrame:
        return self._written("silver/actions") or value_events(self.raw("events"))

    @cached_property
    def adjusted_events(self) -> DataFrame:
        return with_adjusted_value(self.valued_events)

    @cached_property
    def player_matches(self) -> DataFrame:
        return self._written("gold/player_match") or player_match(
            self.lineups, self.valued_events, self.shots
        )

    @cached_property
    def team_matches(self) -> DataFrame:
        return self._written("gold/team_match") or team_match(self.player_matches)

    @cached_property
    def player_seasons(self) -> DataFrame:
        return self._written("gold/player_season") or player_season(self.player_matches)

    @cached_property
    def scouted(self) -> DataFrame:
        """Player-season rows eligible for the scouting table, without the percentile columns."""
        return filter_eligible_players(self.player_seasons)

    @cached_property
    def scouting(self) -> DataFrame:
        return self._written("gold/scouting") or compute_scouting_percentiles(
            self.player_seasons
        )

    @cached_property
    def identities(self) -> DataFrame:
        return player_identity(self.lineups)

    @cached_property
    def xt_profiles(self) -> DataFrame:
        return xt_profiles(self.identities, self.adjusted_events, self.calendar)

    @cached_property
    def finishing_profiles(self) -> DataFrame:
        return finishing_profiles(self.identities, self.shots, self.calendar)
