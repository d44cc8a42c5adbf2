"""DataFrame helpers that accept Spark SQL expression strings."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def with_column_exprs(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the original columns of ``rows``."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def project(rows: DataFrame, /, *columns: str, **exprs: str) -> DataFrame:
    """Select ``columns``, followed by the named expressions."""
    return rows.selectExpr(
        *columns, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in exprs.items())
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast and order columns to match ``schema``, filling missing columns with null and keeping extra columns at the end."""
    input_columns = {name.lower(): quoted(name) for name in rows.columns}
    casts = [
        f"CAST({input_columns.pop(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in schema
    ]
    return rows.selectExpr(*casts, *input_columns.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Perform a null-safe inner or left join on ``keys``, keeping the join keys from the left side."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        [
            *(f"{key} <=> {alias}" for key, alias in key_aliases.items()),
            f"({condition})",
        ]
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())
