"""Read the collector's export, a directory that stores each table as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfspace import schemas
from halfspace.sources.files import HadoopPath

EXPORTED_TABLES = {
    "raw_calendar": schemas.CALENDAR,
    "raw_lineups": schemas.LINEUPS,
    "raw_events": schemas.EVENTS,
    "raw_shots": schemas.SHOTS,
    "stored_files": schemas.STORED_FILES,
    "api_responses": schemas.RESPONSES,
}


def scan_table(
    spark: SparkSession, path: str, schema: StructType, extra_columns: bool = False
) -> DataFrame:
    """Read Parquet with a declared schema. Missing columns are null; ``extra_columns`` keeps undeclared ones."""
    if extra_columns:
        schema = schemas.merge_schemas(
            schema, spark.read.option("mergeSchema", True).parquet(path).schema
        )
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Export:
    """Reader for the tables in an export directory, using the names in ``EXPORTED_TABLES``."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        if not HadoopPath(self.spark, self.folder).exists():
            raise FileNotFoundError(f"there is no folder {self.folder}")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return HadoopPath(self.spark, self.path(name)).exists()

    def read(self, name: str, extra_columns: bool = False) -> DataFrame:
        return scan_table(
            self.spark, self.path(name), EXPORTED_TABLES[name], extra_columns
        )
