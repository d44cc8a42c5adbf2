"""Table definitions for each layer, including partitioning and sort order."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc
from pyspark.sql.types import StructType

from halfspace import schemas
from halfspace.sources.scope import MATCH_PARTITIONING, SEASON_PARTITIONING
from halfspace.sources.table import Table

RAW_TABLES = ("calendar", "lineups", "events", "shots")
CORE_GOLD_TABLES = ("player_match", "team_match", "player_season", "scouting")

# Metadata key under which a silver or gold table records the raw table versions it was built from.
SOURCE_VERSIONS_KEY = "bronze"


class Layer:
    """A folder of tables, each exposed as an attribute named after its subfolder.

    Tables sorted by season are range-partitioned by season, and all others by match. Set ``partitioned`` to False
    to skip partitioning for results that will never be refreshed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partitioned: bool = True
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._partitioned = partitioned

    @property
    def tables(self) -> dict[str, Table]:
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Table)
        }

    def _table(
        self,
        name: str,
        *order_in_season: Column | str,
        schema: StructType | None = None,
    ) -> Table:
        sort_order, partitioning = (
            (["season_id", *order_in_season], SEASON_PARTITIONING)
            if order_in_season
            else ((), MATCH_PARTITIONING)
        )
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            sort_order,
            partitioning if self._partitioned else None,
        )


class Bronze(Layer):
    """Raw feed data, flattened but otherwise unchanged, and the ledger of completed requests."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.calendar = self._table(
            "calendar", "round", "match_id", schema=schemas.CALENDAR
        )
        self.lineups = self._table("lineups", schema=schemas.LINEUPS)
        self.events = self._table("events", schema=schemas.EVENTS)
        self.shots = self._table("shots", schema=schemas.SHOTS)
        self.ledger = self._table("ledger", schema=schemas.LEDGER)

    def versions(self) -> dict[str, int]:
        return {name: self.tables[name].version for name in RAW_TABLES}


class Silver(Layer):
    """Cleaned lineups and shots, valued actions, and actions quarantined for review."""

    def __init__(
        self, spark: SparkSession, folder: str, partitioned: bool = True
    ) -> None:
        super().__init__(spark, folder, partitioned)
        self.lineups = self._table("lineups")
        self.shots = self._table("shots")
        self.actions = self._table("actions")
        self.quarantine = self._table("quarantine")


class Gold(Layer):
    """The four core analytics tables, and the profiles that are built on demand."""

    def __init__(
        self, spark: SparkSession, folder: str, partitioned: bool = True
    ) -> None:
        super().__init__(spark, folder, partitioned)
        table = self._table
        self.player_match = table("player_match")
        self.team_match = table("team_match", "round", "match_id", desc("team_side"))
        self.player_season = table(
            "player_season", "player_id", asc_nulls_last("position")
        )
        self.scouting = table("scouting", "position", desc("pct_xt"), "player_id")

        self.adjusted_actions = table("adjusted_actions")
        self.adjusted_player_match = table("adjusted_player_match")
        self.xt_profiles = table("xt_profiles", desc("xt_p90"), "player_id")
        self.finishing_profiles = table(
            "finishing_profiles", desc("finishing_skill_total"), "player_id"
        )
        self.club_season = table("club_season", desc("total_minutes"), "player_id")
        self.club_percentiles = table(
            "club_percentiles", asc_nulls_last("position"), desc("pct_xt"), "player_id"
        )


class Lake:
    """The bronze, silver and gold layers under one root folder."""

    def __init__(
        self, spark: SparkSession, root: str, partitioned: bool = True
    ) -> None:
        self.root = str(root)
        self.bronze = Bronze(spark, f"{root}/bronze")
        self.silver = Silver(spark, f"{root}/silver", partitioned)
        self.gold = Gold(spark, f"{root}/gold", partitioned)

    def unused_folders(self) -> list[str]:
        """List the data folders no longer referenced by any table in the lake."""
        tables = (
            table
            for layer in (self.bronze, self.silver, self.gold)
            for table in layer.tables.values()
        )
        return [folder for table in tables for folder in table.unused_folders()]
