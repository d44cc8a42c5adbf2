"""Read directories of many small Parquet files with schema drift.

Spark's ``mergeSchema`` rejects a column that is a 64-bit integer in one file and a double in another, which happens
when a writer infers types per file. Instead, executors read only the footers, the files are grouped by the read schema
they require, and Spark's native Parquet reader scans each group.

The native reader needs every path on the driver and takes many milliseconds to open each file. For files with only a
few hundred rows each, the paths can instead be distributed to tasks that read them with PyArrow.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from halfspace.frames import aggregate, with_column_exprs, quoted, union_all
from halfspace.functions.shipping import runs_on_executors
from halfspace.sources.files import HadoopPath, resolve_uri
from halfspace.sources.scratch import materialize, materialize_iteration

# Approximate maximum number of files per query plan. Above this, each batch is first staged in the scratch directory.
FILES_PER_BATCH = 50_000

# A task that reads files with PyArrow flushes its buffer once it reaches this many rows or this many record batches.
_ROWS_PER_HANDOVER = 50_000
_MAX_BUFFERED_CHUNKS = 1000
_FILES_PER_TASK = 2000


@runs_on_executors
def _list_file_batches(
    suffix: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for folder in (
        folder for batch in batches for folder in batch["folder"].to_pylist()
    ):
        file_system, root = resolve_uri(folder)
        file_infos = file_system.get_file_info(
            pyarrow.fs.FileSelector(root, recursive=True)
        )
        names = (
            info.path.removeprefix(root)
            for info in file_infos
            if info.is_file and info.path.endswith(suffix)
        )
        for paths in batched(
            (folder + name for name in names if "/_" not in name and "/." not in name),
            10_000,
        ):
            yield pa.record_batch({"path": list(paths)})


def list_files(spark: SparkSession, folders: Sequence[str], suffix: str) -> DataFrame:
    """List the ``path`` of each file under ``folders`` that ends in ``suffix``. The listing runs on the executors.

    Empty files are included. Following Spark's convention, names that start with a dot or an underscore are skipped.
    """
    locations = [HadoopPath(spark, folder) for folder in folders]
    if missing_uris := [
        location.uri() for location in locations if not location.exists()
    ]:
        raise FileNotFoundError(f"there is no folder {missing_uris[0]}")
    folders_df = spark.createDataFrame(
        pa.table({"folder": [location.uri() for location in locations]})
    )
    return folders_df.mapInArrow(partial(_list_file_batches, suffix), "path string")


def _read_footer_schema(uri: str) -> bytes:
    file_system, path = resolve_uri(uri)
    return (
        pq.read_schema(path, filesystem=file_system)
        .remove_metadata()
        .serialize()
        .to_pybytes()
    )


@runs_on_executors
def _with_footer_schemas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "footer",
            pa.array(map(_read_footer_schema, batch["path"].to_pylist()), pa.binary()),
        )


@runs_on_executors
def _with_schema_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each file's schema ID as ``layout``. A directory may be partitioned, so it gets a unique ID."""

    def get_schema_id(uri: str) -> bytes:
        file_system, path = resolve_uri(uri)
        return (
            _read_footer_schema(uri)
            if file_system.get_file_info(path).is_file
            else uri.encode()
        )

    for batch in batches:
        yield batch.append_column(
            "layout",
            pa.array(map(get_schema_id, batch["path"].to_pylist()), pa.binary()),
        )


def scan_files_by_schema(
    spark: SparkSession, paths: Mapping[int, str], id_column: str | None = None
) -> Iterator[DataFrame]:
    """Yield one DataFrame per schema for Parquet files keyed by ID. ``id_column``, if given, holds the file ID."""
    path_table = pa.table(
        {
            "_id": list(paths),
            "path": [HadoopPath(spark, path).uri() for path in paths.values()],
        }
    )
    files_df = spark.createDataFrame(path_table).mapInArrow(
        _with_schema_ids, "_id long, path string, layout binary"
    )
    files_by_schema = defaultdict(list)
    for file in files_df.collect():
        files_by_schema[bytes(file.layout)].append(
            {"_id": file["_id"], "_path": file.path}
        )
    for files in files_by_schema.values():
        uris = sorted({file["_path"] for file in files})
        file_uri = (
            expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
            if len(uris) > 1
            else lit(uris[0])
        )
        file_ids_df = broadcast(spark.createDataFrame(pa.Table.from_pylist(files)))
        df = (
            spark.read.parquet(*uris)
            .withColumn("_path", file_uri)
            .join(file_ids_df, "_path", "left")
        )
        if id_column:
            df = with_column_exprs(
                df,
                **{
                    id_column: "coalesce(_id, raise_error('an unknown file was read: ' || _path))"
                },
            )
        yield df.drop("_id", "_path")


def _parse_footer_schema(footer: bytes) -> StructType:
    return from_arrow_schema(pa.ipc.read_schema(pa.py_buffer(footer)))


def _common_type(one: DataType, other: DataType) -> DataType:
    """Widen to a common type, falling back to string. Field names merge case-insensitively, preferring lowercase."""
    if one == other or NullType() in (one, other):
        return other if one == NullType() else one
    if isinstance(one, StructType) and isinstance(other, StructType):
        fields: dict[str, StructField] = {}
        for field in (*one, *other):
            existing = fields.get(field.name.lower(), field)
            fields[field.name.lower()] = StructField(
                max(existing.name, field.name),
                _common_type(existing.dataType, field.dataType),
            )
        return StructType(list(fields.values()))
    if isinstance(one, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(_common_type(one.elementType, other.elementType))
    if isinstance(one, NumericType) and isinstance(other, NumericType):
        return (
            LongType()
            if isinstance(one, IntegralType) and isinstance(other, IntegralType)
            else DoubleType()
        )
    return StringType()


def _resolve_read_type(common: DataType, source_type: DataType | None) -> DataType:
    """Return the structure of ``common`` with the source file's types, so that it can be cast to ``common``.

    A null-typed field is requested under a name that is not in the file, so it reads as null. A field that is untyped
    in every file defaults to string.
    """
    if isinstance(common, StructType) and isinstance(source_type, StructType | None):
        types_by_name = {
            field.name.lower(): field.dataType for field in source_type or ()
        }
        fields = []
        for field in common:
            name = field.name
            field_type = types_by_name.get(field.name.lower())
            if field_type == NullType():
                name, field_type = f"{name} (always null)", None
            fields.append(
                StructField(name, _resolve_read_type(field.dataType, field_type))
            )
        return StructType(fields)
    if isinstance(common, ArrayType) and isinstance(source_type, ArrayType | None):
        return ArrayType(
            _resolve_read_type(
                common.elementType, source_type and source_type.elementType
            )
        )
    return source_type or (StringType() if common == NullType() else common)


@runs_on_executors
def _resolve_read_schemas(common: StructType, footers: pa.Array) -> pa.Array:
    return pa.array(
        map(
            cache(
                lambda footer: _resolve_read_type(
                    common, _parse_footer_schema(footer)
                ).json()
            ),
            footers.to_pylist(),
        )
    )


def _read_chunks_by_schema(uris: Iterable[str]) -> Iterator[pa.Table]:
    """Read the files into Arrow tables of bounded size, each combining files with the same schema."""
    buffers = defaultdict(list)
    row_count = 0
    chunk_count = 0
    for file_system, path in map(resolve_uri, uris):
        with file_system.open_input_file(path) as source:
            file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
            for chunk in file.iter_batches(
                max(min(file.metadata.num_rows, _ROWS_PER_HANDOVER), 1),
                use_threads=False,
            ):
                buffers[chunk.schema.remove_metadata().serialize().to_pybytes()].append(
                    chunk
                )
                row_count, chunk_count = row_count + chunk.num_rows, chunk_count + 1
                if (
                    row_count >= _ROWS_PER_HANDOVER
                    or chunk_count >= _MAX_BUFFERED_CHUNKS
                ):
                    yield from map(pa.Table.from_batches, buffers.values())
                    buffers, row_count, chunk_count = defaultdict(list), 0, 0
    yield from map(pa.Table.from_batches, buffers.values())


@runs_on_executors
def _read_file_batches(
    slots: Sequence[tuple[str, DataType]],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read each source column into the output column for its (name, type) pair in ``slots``; the rest are null."""
    for table in _read_chunks_by_schema(
        uri for batch in batches for uri in batch["path"].to_pylist()
    ):
        arrays = {
            (field.name.lower(), field.dataType): table[i]
            for i, field in enumerate(from_arrow_schema(table.schema))
        }
        columns = [
            (
                arrays[slot].cast(field.type, safe=False)
                if slot in arrays
                else pa.nulls(table.num_rows, field.type)
            )
            for slot, field in zip(slots, schema, strict=True)
        ]
        yield from pa.table(columns, schema=schema).combine_chunks().to_batches()


def _cast_to_common_type(
    value: Column, source_type: DataType, common: DataType
) -> Column:
    """Cast a value to the common type, aligning struct fields by name."""
    if isinstance(source_type, StructType) and isinstance(common, StructType):
        by_name = {
            field.name.lower(): (value[field.name], field.dataType)
            for field in source_type
        }
        default = (lit(None), NullType())
        fields = (
            _cast_to_common_type(
                *by_name.get(f.name.lower(), default), f.dataType
            ).alias(f.name)
            for f in common
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(source_type, ArrayType) and isinstance(common, ArrayType):
        return transform(
            value,
            lambda element: _cast_to_common_type(
                element, source_type.elementType, common.elementType
            ),
        )
    return value.cast(common)


def _read_in_tasks(
    paths: DataFrame, slots: Sequence[tuple[str, DataType]], common: StructType
) -> DataFrame:
    """Read files with PyArrow on the executors, preserving source types so that all casts follow Spark's rules."""
    schema = StructType(
        [
            StructField(f"slot_{i}", source_type)
            for i, (_, source_type) in enumerate(slots)
        ]
    )
    raw_df = paths.mapInArrow(
        partial(_read_file_batches, slots, to_arrow_schema(schema)), schema
    )
    target_types = {field.name.lower(): field.dataType for field in common}
    candidates = defaultdict(list)
    for slot, (name, source_type) in zip(schema.names, slots, strict=True):
        candidates[name].append(
            _cast_to_common_type(col(slot), source_type, target_types[name])
        )
    return raw_df.select(
        *(coalesce(*candidates[name.lower()]).alias(name) for name in common.names)
    )


def scan_union_by_name(
    spark: SparkSession,
    *folders: str,
    if_empty: StructType | None = None,
    in_tasks: bool = False,
) -> DataFrame:
    """Read and union all ``*.parquet`` files under ``folders``, ignoring other files such as markers.

    Columns are aligned by name, missing columns are null, and numeric types are widened. If there are no files, return
    an empty DataFrame with schema ``if_empty``, or raise if it is not set. Use ``in_tasks`` for very many tiny files:
    the paths stay on the executors, and the query plan does not grow with the file count.
    """
    paths_df = list_files(spark, folders, ".parquet").repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    paths_df = materialize(paths_df) if in_tasks else paths_df
    files_df = paths_df.mapInArrow(_with_footer_schemas, "path string, footer binary")
    files_df = files_df if in_tasks else materialize(files_df)
    common, file_count, slots = StructType(), 0, {}
    footers_df = aggregate(
        files_df, ["footer"], files="count(*)", first="min(path)"
    ).orderBy("first")
    for row in footers_df.toLocalIterator():
        file_schema = _parse_footer_schema(row.footer)
        common, file_count = _common_type(common, file_schema), file_count + row.files
        slots |= dict.fromkeys(
            (field.name.lower(), field.dataType) for field in file_schema
        )
    if not file_count:
        if if_empty is None:
            raise FileNotFoundError(
                f"there are no Parquet files under {', '.join(map(str, folders))}"
            )
        return spark.createDataFrame([], if_empty).limit(0)
    if in_tasks:
        num_tasks = math.ceil(file_count / _FILES_PER_TASK)
        paths_df = (
            paths_df.repartition(num_tasks, "path")
            if num_tasks > spark.sparkContext.defaultParallelism
            else paths_df
        )
        return _read_in_tasks(paths_df, list(slots), _resolve_read_type(common, None))

    def scan_group(schema: StructType, group_paths: list[str]) -> DataFrame:
        field_pairs = zip(schema.names, _resolve_read_type(common, None), strict=True)
        columns = (
            col(quoted(name)).cast(field.dataType).alias(field.name)
            for name, field in field_pairs
        )
        return spark.read.schema(schema).parquet(*group_paths).select(*columns)

    files_df = files_df.withColumn(
        "layout",
        arrow_udf(lambda footer: _resolve_read_schemas(common, footer), "string")(
            "footer"
        ),
    )
    files_df = with_column_exprs(
        files_df,
        batch=f"pmod(xxhash64(path), {math.ceil(file_count / FILES_PER_BATCH)})",
    )
    groups = (
        aggregate(files_df, ["batch", "layout"], paths="collect_list(path)")
        .orderBy("batch")
        .toLocalIterator()
    )
    batch_dfs = (
        union_all(
            scan_group(StructType.fromJson(json.loads(row.layout)), row.paths)
            for row in rows
        )
        for _, rows in groupby(groups, key=lambda row: row.batch)
    )
    return union_all(
        map(materialize_iteration, batch_dfs)
        if file_count > FILES_PER_BATCH
        else batch_dfs
    )
