"""Incrementally refresh the silver and gold tables after ingestion, recomputing only affected matches and seasons.

Each table records the raw table versions it was built from and refreshes independently from those versions. A refresh
is therefore idempotent and restartable, can span any number of batches, and gives the same result as a full rebuild.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from halfspace import schemas
from halfspace.frames import project, union_all
from halfspace.operators.actions import refine_actions, value_events
from halfspace.operators.calendar import current_calendar
from halfspace.operators.lineups import clean_lineups
from halfspace.operators.matches import player_match, team_match
from halfspace.operators.percentiles import compute_scouting_percentiles
from halfspace.operators.seasons import player_season
from halfspace.operators.shots import clean_shots
from halfspace.plans.bronze import run_bronze
from halfspace.plans.lake import SOURCE_VERSIONS_KEY, RAW_TABLES, Bronze, Lake
from halfspace.sources.scope import SEASON_PARTITIONING, KeyScope, get_match_scope
from halfspace.sources.table import Table


def find_affected_matches(
    bronze: Bronze, since_versions: Mapping[str, int]
) -> KeyScope:
    """Find matches with a changed calendar row or new rows in any other raw table after ``since_versions``."""
    changes = {
        name: bronze.tables[name].read(after=since_versions[name])
        for name in RAW_TABLES
    }
    if "changed_in" in changes["calendar"].columns:
        changes["calendar"] = changes["calendar"].filter(
            f"changed_in IS NULL OR changed_in > {since_versions['calendar']}"
        )
    return get_match_scope(
        union_all(project(df, "match_id") for df in changes.values())
    )


class _IncrementalRefresh:
    """Refreshes tables from the raw tables, sharing change detection between tables with the same source versions."""

    def __init__(self, bronze: Bronze) -> None:
        self.bronze = bronze
        self.notes = {SOURCE_VERSIONS_KEY: bronze.versions()}
        self._found: dict[tuple, KeyScope] = {}

    def is_behind(self, table: Table) -> bool:
        if not table.exists():
            raise FileNotFoundError(
                f"there is no table to refresh at {table.path}; build it first"
            )
        return table.notes.get(SOURCE_VERSIONS_KEY) != self.notes[SOURCE_VERSIONS_KEY]

    def matches_for(self, table: Table) -> KeyScope:
        since_versions = table.notes.get(SOURCE_VERSIONS_KEY) or dict.fromkeys(
            RAW_TABLES, 0
        )
        if (cache_key := tuple(since_versions.items())) not in self._found:
            self._found[cache_key] = find_affected_matches(self.bronze, since_versions)
        return self._found[cache_key]

    def by_match(self, table: Table, build_fn: Callable[[KeyScope], DataFrame]) -> None:
        if self.is_behind(table):
            matches = self.matches_for(table)
            table.supersede(build_fn(matches), matches, self.notes)

    def by_season(
        self,
        table: Table,
        player_matches: Table,
        build_fn: Callable[[KeyScope], DataFrame],
        *keys: str,
    ) -> None:
        """Replace rows in seasons that contain an affected match now, or did when ``table`` was last written."""
        if self.is_behind(table):
            matches = self.matches_for(table)
            versions = (table.notes.get("player_match"), player_matches.version)
            seasons = KeyScope(
                union_all(
                    player_matches.read(matches, version=version)
                    for version in versions
                ),
                SEASON_PARTITIONING,
                *keys,
            )
            table.upsert(
                build_fn(seasons), seasons, {**self.notes, "player_match": versions[-1]}
            )

    def calendar(self, matches: KeyScope | None) -> DataFrame:
        return current_calendar(self.bronze.calendar.read(matches))

    def lineups(self, matches: KeyScope | None) -> DataFrame:
        return clean_lineups(self.bronze.lineups.read(matches), self.calendar(matches))

    def shots(self, matches: KeyScope | None) -> DataFrame:
        return clean_shots(self.bronze.shots.read(matches))

    def player_match(self, matches: KeyScope | None) -> DataFrame:
        events = project(self.bronze.events.read(matches), *schemas.EVENTS.names)
        return player_match(
            self.lineups(matches), value_events(events), self.shots(matches)
        )


def rebuild_player_match(bronze: Bronze, table: Table) -> None:
    """Fully rebuild the player-match table directly from bronze."""
    refresh = _IncrementalRefresh(bronze)
    table.replace(refresh.player_match(None), refresh.notes)


def refresh_player_match(bronze: Bronze, table: Table) -> DataFrame:
    """Refresh only the player-match table, directly from bronze, and return the affected matches."""
    refresh = _IncrementalRefresh(bronze)
    matches = refresh.matches_for(table)
    refresh.by_match(table, refresh.player_match)
    return matches.keys


def refresh_lake(lake: Lake) -> DataFrame:
    """Refresh the silver lineups, shots and actions and the four core gold tables.

    Return the matches that changed since the scouting table was last updated.
    """
    refresh = _IncrementalRefresh(lake.bronze)
    silver = lake.silver
    gold = lake.gold

    def build_actions(matches: KeyScope) -> DataFrame:
        inputs = (
            lake.bronze.events.read(matches),
            silver.lineups.read(matches),
            refresh.calendar(matches),
        )
        return refine_actions(*inputs, ranges=silver.actions.ranges)

    def build_player_match(matches: KeyScope) -> DataFrame:
        return player_match(
            silver.lineups.read(matches),
            silver.actions.read(matches),
            silver.shots.read(matches),
        )

    def build_team_match(_: KeyScope) -> DataFrame:
        return team_match(gold.player_match.read(refresh.matches_for(gold.team_match)))

    def build_player_season(seasons: KeyScope) -> DataFrame:
        return player_season(
            gold.player_match.read(get_match_scope(gold.team_match.read(seasons)))
        )

    def build_scouting(seasons: KeyScope) -> DataFrame:
        return compute_scouting_percentiles(gold.player_season.read(seasons))

    refresh.by_match(silver.lineups, refresh.lineups)
    refresh.by_match(silver.shots, refresh.shots)
    refresh.by_match(silver.actions, build_actions)
    refresh.by_match(gold.player_match, build_player_match)
    affected_matches = refresh.matches_for(gold.scouting)
    refresh.by_season(gold.team_match, gold.player_match, build_team_match, "match_id")
    refresh.by_season(gold.player_season, gold.player_match, build_player_season)
    refresh.by_season(gold.scouting, gold.player_match, build_scouting)
    return affected_matches.keys


def ingest_and_refresh(
    responses: DataFrame, root: str, all_fields: bool = False
) -> Lake:
    """Ingest ``responses`` into an already built lake and incrementally refresh its core tables."""
    lake = Lake(responses.sparkSession, root)
    run_bronze(responses, lake.bronze.folder, all_fields=all_fields)
    refresh_lake(lake)
    return lake
