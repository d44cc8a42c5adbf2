"""Compact a folder of small files into a table with fewer, larger files."""

from pyspark.sql import DataFrame

from halfspace.sources.drifting import scan_union_by_name
from halfspace.sources.table import Table


def compact_files(folder: str, table: Table) -> DataFrame:
    """Overwrite ``table`` with all rows in ``folder`` and return the written data. Source files are not modified."""
    return table.replace(scan_union_by_name(table.spark, folder).hint("rebalance"))
