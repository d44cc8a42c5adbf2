"""Reduce shuffle size with map-side aggregation and compressed columnar encoding.

A shuffle serializes rows individually, at three to six times their size in Parquet. To avoid this, a task's rows for
the same target partition are encoded together as one Parquet value, called a bundle. The encoding is lossless.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, coalesce, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from halfspace.frames import aggregate, with_column_exprs, project, quoted
from halfspace.functions.shipping import runs_on_executors

# Uncompressed sizes: how much a task buffers before flushing, and the size limits of a bundle.
# Below the minimum, Parquet's dictionary and footer overhead outweighs the savings, so rows are shuffled unbundled.
BUFFER_BYTES = 32 << 20
MIN_BUNDLE_BYTES = 32 << 10
MAX_BUNDLE_BYTES = 4 << 20

_BUNDLEABLE_TYPES = {
    "boolean",
    "integer",
    "long",
    "double",
    "decimal",
    "string",
    "timestamp",
}


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def sum_within_partitions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute partial sums of all other columns by ``keys`` without a shuffle. A key may still have multiple rows."""
    value_types = {name: dtype for name, dtype in rows.dtypes if name not in keys}
    # Pack columns of the same type into arrays: Spark transfers a few arrays to Python faster than many columns.
    column_groups = [
        [name for name in value_types if value_types[name] == dtype]
        for dtype in sorted(set(value_types.values()))
    ]
    schema = aggregate(
        rows, keys, **{name: f"sum({name})" for name in value_types}
    ).schema
    arrow_schema = to_arrow_schema(schema)
    result_columns = [*keys, *(f"{name}_sum" for name in value_types)]

    @runs_on_executors
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches):
            columns = {key: table[key] for key in keys}
            for names, array in zip(
                column_groups, table.columns[len(keys) :], strict=True
            ):
                values = array.combine_chunks().flatten()
                columns |= {
                    name: values.take(np.arange(i, len(values), len(names)))
                    for i, name in enumerate(names)
                }
            sums = (
                pa.table(columns)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "sum") for name in value_types])
            )
            yield from sums.select(result_columns).rename_columns(
                arrow_schema.names
            ).cast(arrow_schema).to_batches()

    return project(
        rows, *keys, *(f"array({', '.join(names)})" for names in column_groups)
    ).mapInArrow(sum_batches, schema)


def _to_parquet_bytes(table: pa.Table) -> bytes:
    int_encodings = {
        field.name: "BYTE_STREAM_SPLIT"
        for field in table.schema
        if pa.types.is_integer(field.type)
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=[
            name for name in table.column_names if name not in int_encodings
        ],
        column_encoding=int_encodings,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


@runs_on_executors
def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode rows by ``target`` as shuffle records, each holding a ``bundle`` or one unbundled row in ``loose``."""
    names = ["target", "bundle", "loose"]
    for table in _buffer_batches(batches):
        table = table.sort_by("target")
        targets = table["target"].to_numpy()
        rows = table.drop_columns("target")
        _, offsets, counts = np.unique(targets, return_index=True, return_counts=True)
        is_bundled = counts * rows.nbytes >= MIN_BUNDLE_BYTES * len(rows)
        null_row = pa.nulls(1, pa.struct(rows.schema))
        for offset, count in zip(offsets[is_bundled], counts[is_bundled], strict=True):
            num_bundles = min(
                rows.slice(offset, count).nbytes // MAX_BUNDLE_BYTES + 1, count
            )
            for start, end in pairwise(
                offset + np.arange(num_bundles + 1) * count // num_bundles
            ):
                bundle = _to_parquet_bytes(rows.slice(start, end - start))
                yield pa.record_batch(
                    [targets[start : start + 1], [bundle], null_row], names
                )
        is_unbundled = np.repeat(~is_bundled, counts)
        if is_unbundled.any():
            unbundled = rows.filter(is_unbundled).to_struct_array()
            yield from pa.table(
                [
                    targets[is_unbundled],
                    pa.nulls(len(unbundled), pa.binary()),
                    unbundled,
                ],
                names,
            ).to_batches()


def repartition_in_bundles(
    rows: DataFrame, num_partitions: int, target: str
) -> DataFrame:
    """Repartition like ``rows.repartitionById(num_partitions, target)``, but with a much smaller shuffle.

    ``target`` must not be null. Falls back to a regular shuffle if any other column is not of a supported numeric,
    boolean, timestamp or string type.
    """
    fields = [field for field in rows.schema if field.name != target]
    if any(field.dataType.typeName() not in _BUNDLEABLE_TYPES for field in fields):
        return rows.repartitionById(num_partitions, target)
    aliases = {target: "target"} | {
        field.name: f"c{i}" for i, field in enumerate(fields)
    }
    row_schema = StructType(
        [StructField(aliases[field.name], field.dataType) for field in fields]
    )
    arrow_schema = to_arrow_schema(row_schema)

    @arrow_udf(ArrayType(row_schema))
    def decode_bundle(bundles: pa.Array) -> pa.Scalar:
        if not bundles[0].is_valid:
            return pa.scalar(None, pa.list_(pa.struct(arrow_schema)))
        table = pq.ParquetFile(pa.BufferReader(bundles[0].as_buffer())).read(
            use_threads=False
        )
        return pa.ListArray.from_arrays(
            [0, len(table)], table.to_struct_array().combine_chunks()
        )[0]

    shuffle_schema = (
        StructType()
        .add("target", "integer")
        .add("bundle", "binary")
        .add("loose", row_schema)
    )
    renamed = project(rows, **{alias: quoted(name) for name, alias in aliases.items()})
    shuffled = renamed.mapInArrow(_bundle, shuffle_schema).repartitionById(
        num_partitions, "target"
    )
    numbered = with_column_exprs(shuffled, number="monotonically_increasing_id()")
    chunks = aggregate(
        with_column_exprs(
            numbered, piece="if(bundle IS NULL, ~shiftright(number, 10), number)"
        ),
        ["target", "piece"],
        bundle="first(bundle)",
        loose="collect_list(loose)",
    )
    # A window UDF preserves the known output partitioning. After a scalar UDF, Spark would reshuffle for the next join.
    contents = coalesce(
        decode_bundle("bundle").over(Window.partitionBy("target", "piece")), "loose"
    )
    decoded = chunks.select("target", contents.alias("contents")).select(
        "target", inline("contents")
    )
    return decoded.select(
        *(col(aliases[f.name]).alias(f.name, metadata=f.metadata) for f in rows.schema)
    )
