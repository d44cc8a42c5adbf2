"""Versioned Parquet tables with atomic writes whose cost depends only on the affected data.

Spark's ``overwrite`` mode deletes the old files first and its ``append`` mode exposes files one at a time, so an
interrupted job leaves a partial table. Here each write goes to a new directory under ``data/``, range-partitioned by a
key, and is committed only once a manifest under ``versions/`` references it. Files are never modified or deleted, so a
job can also read the table that it overwrites.

Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import DoubleType, LongType, NullType, StructField, StructType

from halfspace.frames import (
    aggregate,
    with_column_exprs,
    join_null_safe,
    quoted,
    union_all,
)
from halfspace.schemas import merge_schemas
from halfspace.sources.export import scan_table
from halfspace.sources.files import HadoopPath
from halfspace.sources.scope import MAX_BROADCAST_VALUES, RangePartitioning, KeyScope

# A partition is compacted when appends have spread it over more than this many parts.
MAX_PIECES_PER_RANGE = 8

COMPRESSION = "zstd"


class _DataPart(NamedTuple):
    """The output directory of one write. ``ranges`` lists its active partitions, or is None if it is unpartitioned.

    ``whole`` lists the columns that were still long when it was written and have since been widened to double.
    """

    location: str
    number: int
    ranges: list[int] | None
    whole: Sequence[str] = ()


class _SupersededKeys(NamedTuple):
    """A directory of at most ``size`` tombstones in ``ranges``. Each hides a key's rows from before version ``_since``."""

    location: str
    schema: str
    size: int
    ranges: list[int]


@dataclass(frozen=True)
class _VersionManifest:
    """The contents of one manifest file under ``versions/``."""

    number: int = 0
    schema: dict | None = None
    ranges: RangePartitioning | None = None
    parts: list[_DataPart] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    superseded: _SupersededKeys | None = None


def _filter_parts_by_range(
    parts: Sequence[_DataPart], ranges: Collection[int], inside: bool
) -> list[_DataPart]:
    """Return the partitioned parts, pruned to their partitions inside or outside ``ranges``."""
    pruned = (
        part._replace(ranges=[n for n in part.ranges or () if (n in ranges) == inside])
        for part in parts
    )
    return [part for part in pruned if part.ranges]


def _get_unpartitioned_parts(parts: Sequence[_DataPart]) -> list[_DataPart]:
    return [part for part in parts if part.ranges is None]


def _rebalance_by_range(rows: DataFrame, ranges: RangePartitioning) -> DataFrame:
    return (
        rows
        if "_range" in rows.columns
        else with_column_exprs(rows, _range=ranges.formula).hint("rebalance", "_range")
    )


class Table:
    """A versioned table at ``path``. With a declared ``schema``, it reads as empty until the first write.

    A write can attach commit metadata as ``notes``, such as the inputs it includes, so that a restarted or later job
    can tell what has been processed. A DataFrame with a ``_range`` column is assumed to be partitioned by it already
    and is written without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        order_by: Sequence[Column | str] = (),
        ranges: RangePartitioning | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.order_by = order_by
        self._declared = schema or StructType()
        self._seen = self._unwritten = _VersionManifest(ranges=ranges)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest().number

    @property
    def notes(self) -> dict:
        return self._latest().notes

    @property
    def ranges(self) -> RangePartitioning | None:
        return self._latest().ranges

    def exists(self) -> bool:
        return self.version > 0

    def read(
        self, scope: KeyScope | None = None, after: int = 0, version: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot at ``version``. Later writes do not change the result.

        ``scope`` restricts the read to its keys, and ``after`` restricts it to rows written after that version.
        """
        state = self._latest() if version is None else self._load(version)
        parts = [part for part in state.parts if part.number > after]
        if scope and scope.ranges == state.ranges:
            parts = _get_unpartitioned_parts(parts) + _filter_parts_by_range(
                parts, scope.touched, inside=True
            )
        df = self._scan(state, parts)
        df = (df.filter(f"_version > {int(after)}") if after else df).drop("_version")
        return scope.only(df) if scope else df

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by range ahead of the write, so that columns added afterwards are not shuffled."""
        return (
            rows
            if self.order_by or not self.ranges
            else _rebalance_by_range(rows, self.ranges)
        )

    def adopt(self, parquet_path: str) -> None:
        """Initialize a new table from existing Parquet data, which is referenced in place and never modified."""
        schema = scan_table(
            self.spark, parquet_path, self._declared, extra_columns=True
        ).schema
        part = _DataPart(HadoopPath(self.spark, parquet_path).uri(), 1, None)
        self._commit(replace(self._unwritten, schema=schema.jsonValue()), [part], None)

    def replace(self, rows: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Overwrite the whole table and return the new snapshot."""
        state = replace(
            self._latest(),
            schema=rows.drop("_range").schema.jsonValue(),
            superseded=None,
        )
        self._commit(state, self._write(state, self._stamped(state, rows)), notes)
        return self.read()

    def append(self, rows: DataFrame, notes: Mapping | None = None) -> None:
        """Append rows to a partitioned table. New columns are added to the schema and are null in existing rows."""
        state = self._widened_for(rows)
        if not state.ranges:
            raise ValueError(
                f"{self.path} has no ranges, so its appended pieces could not be merged"
            )
        self._add(state, rows, notes)

    def upsert(
        self, rows: DataFrame, scope: KeyScope, notes: Mapping | None = None
    ) -> None:
        """Replace the existing rows for the keys in ``scope`` with ``rows``, whose keys must all be in scope.

        Only the affected partitions are rewritten, along with a one-time rewrite of any data that is still
        unpartitioned or contains superseded rows.
        """
        state = self._widened_for(rows)
        if state.ranges not in (None, scope.ranges):
            raise ValueError(
                f"{self.path} is partitioned by {state.ranges}, not by {scope.ranges}"
            )
        state = replace(state, ranges=scope.ranges)
        ranges = scope.touched.union(
            state.superseded.ranges if state.superseded else ()
        )
        existing_df = self._scan(
            state,
            _get_unpartitioned_parts(state.parts)
            + _filter_parts_by_range(state.parts, ranges, inside=True),
        )
        new_parts = self._write(
            state,
            union_all(
                [scope.without(existing_df), self._stamped(state, rows.drop("_range"))]
            ),
        )
        self._commit(
            replace(state, superseded=None),
            _filter_parts_by_range(state.parts, ranges, inside=False) + new_parts,
            notes,
        )

    def supersede(
        self, rows: DataFrame, scope: KeyScope, notes: Mapping | None = None
    ) -> None:
        """Upsert using merge-on-read, writing only ``rows`` and tombstones. Suits a few keys in each of many partitions.

        Superseded rows stay in their files and are filtered out on read. Falls back to :meth:`upsert`, which purges
        them, once the tombstones are too many to broadcast, and for sorted or unpartitioned data or composite keys.
        """
        state = self._widened_for(rows)
        previous = state.superseded
        key_count = scope.size + (previous.size if previous else 0)
        can_merge_on_read = (
            state.ranges == scope.ranges
            and len(scope.keys.columns) == 1
            and not _get_unpartitioned_parts(state.parts)
        )
        if self.order_by or not can_merge_on_read or key_count > MAX_BROADCAST_VALUES:
            return self.upsert(rows, scope, notes)
        tombstones_df = with_column_exprs(scope.keys, _since=f"{state.number + 1}L")
        location = f"data/{uuid.uuid4().hex}"
        if previous:
            tombstones_df = aggregate(
                union_all([tombstones_df, self._keys(previous)]),
                scope.keys.columns,
                _since="max(_since)",
            )
        tombstones_df.write.parquet(f"{self.path}/{location}")
        ranges = sorted(scope.touched.union(previous.ranges if previous else ()))
        superseded = _SupersededKeys(
            location, tombstones_df.schema.toDDL(), key_count, ranges
        )
        return self._add(replace(state, superseded=superseded), rows, notes)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by old versions or aborted writes, for the owner to delete once all jobs finish."""
        state = self._latest()
        used, unused = {part.location: part.ranges for part in state.parts}, []
        if state.superseded:
            used[state.superseded.location] = None
        for location in (
            f"data/{name}"
            for name in HadoopPath(self.spark, f"{self.path}/data").names()
        ):
            if location not in used:
                unused.append(location)
            elif used[location] is not None:
                unused += (
                    f"{location}/_range={n}"
                    for n in self._ranges_in(location)
                    if n not in used[location]
                )
        return [f"{self.path}/{location}" for location in unused]

    def _file(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/versions/{number:012d}.json")

    def _latest(self) -> _VersionManifest:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = self._seen.number, 1
        while self._file(version + step).exists():
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step if self._file(version + step).exists() else 0
        self._seen = self._load(version)
        return self._seen

    def _load(self, number: int) -> _VersionManifest:
        if number in (0, self._seen.number):
            return self._seen if number else self._unwritten
        state = _VersionManifest(**json.loads(self._file(number).read_text()))
        state = replace(
            state, superseded=state.superseded and _SupersededKeys(*state.superseded)
        )
        return replace(
            state,
            ranges=state.ranges and RangePartitioning(*state.ranges),
            parts=[_DataPart(*p) for p in state.parts],
        )

    def _add(
        self, state: _VersionManifest, rows: DataFrame, notes: Mapping | None
    ) -> None:
        parts = state.parts + self._write(state, self._stamped(state, rows))
        part_counts = Counter(
            range_id for part in parts for range_id in part.ranges or ()
        )
        if fragmented := {
            range_id
            for range_id, count in part_counts.items()
            if count > MAX_PIECES_PER_RANGE
        }:
            compacted = self._write(
                state,
                self._scan(
                    state, _filter_parts_by_range(parts, fragmented, inside=True)
                ),
            )
            parts = (
                _get_unpartitioned_parts(parts)
                + _filter_parts_by_range(parts, fragmented, inside=False)
                + compacted
            )
        self._commit(state, parts, notes)

    def _commit(
        self, state: _VersionManifest, parts: list[_DataPart], notes: Mapping | None
    ) -> None:
        state = replace(
            state,
            number=state.number + 1,
            parts=parts,
            notes={**state.notes, **(notes or {})},
        )
        self._file(state.number).publish_text(json.dumps(asdict(state)))
        self._seen = state

    def _schema(self, state: _VersionManifest) -> StructType:
        return (
            merge_schemas(self._declared, StructType.fromJson(state.schema))
            if state.schema
            else self._declared
        )

    def _widened_for(self, rows: DataFrame) -> _VersionManifest:
        """Return the manifest with its schema evolved for ``rows``. Void may become any type, and long may become double."""
        state, rows = self._latest(), rows.drop("_range")
        columns = {
            column.name.lower(): column
            for column in merge_schemas(self._schema(state), rows.schema)
        }
        for new in rows.schema:
            old = columns[new.name.lower()]
            if (old.dataType, new.dataType) == (LongType(), DoubleType()):
                state = replace(
                    state,
                    parts=[
                        part._replace(whole=[*part.whole, old.name])
                        for part in state.parts
                    ],
                )
            elif old.dataType.simpleString() not in (
                "void",
                new.dataType.simpleString(),
            ):
                types = old.dataType.simpleString(), new.dataType.simpleString()
                raise ValueError(
                    f"{self.path} stores {new.name} as {types[0]}, not as {types[1]}"
                )
            columns[new.name.lower()] = StructField(
                old.name, new.dataType, metadata=new.metadata or old.metadata
            )
        return replace(state, schema=StructType(list(columns.values())).jsonValue())

    def _scan(self, state: _VersionManifest, parts: Sequence[_DataPart]) -> DataFrame:
        """Read the non-superseded rows of ``parts``, with the ``_version`` that added each row."""
        if not self._schema(state):
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = merge_schemas(
            self._schema(state), StructType().add("_version", LongType())
        )
        paths = defaultdict(list)
        for part in parts:
            folder = (
                f"{self.path}/{part.location}"
                if part.location.startswith("data/")
                else part.location
            )
            paths[tuple(part.whole)] += (
                [f"{folder}/_range={n}" for n in part.ranges]
                if part.ranges
                else [folder]
            )
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins and unions with it.
            return self.spark.createDataFrame([], schema).limit(0)
        df = union_all(
            self._read_as(schema, long_columns, folders)
            for long_columns, folders in paths.items()
        )
        if not state.superseded:
            return df
        tombstones_df = broadcast(self._keys(state.superseded))
        return join_null_safe(
            df, tombstones_df, [state.ranges.column], "anti", "_version < _since"
        )

    def _keys(self, superseded: _SupersededKeys) -> DataFrame:
        return self.spark.read.schema(superseded.schema).parquet(
            f"{self.path}/{superseded.location}"
        )

    def _read_as(
        self, schema: StructType, whole: Collection[str], folders: Sequence[str]
    ) -> DataFrame:
        read_fields = [
            StructField(c.name, LongType()) if c.name in whole else c
            for c in schema
            if c.dataType != NullType()
        ]
        df = self.spark.read.schema(StructType(read_fields)).parquet(*folders)
        if read_fields == schema.fields:
            return df
        values = (
            (
                lit(None)
                if c.dataType == NullType()
                else col(quoted(c.name)).cast(c.dataType)
            )
            for c in schema
        )
        return df.select(
            *(
                value.alias(c.name, metadata=c.metadata)
                for value, c in zip(values, schema, strict=True)
            )
        )

    @staticmethod
    def _stamped(state: _VersionManifest, rows: DataFrame) -> DataFrame:
        return with_column_exprs(rows, _version=f"{state.number + 1}L")

    def _write(self, state: _VersionManifest, rows: DataFrame) -> list[_DataPart]:
        """Write rows to a new directory. Sorting by the key lets later scans skip most Parquet pages in a partition."""
        location = f"data/{uuid.uuid4().hex}"
        rows = rows.drop(
            *(name for name, data_type in rows.dtypes if data_type == "void")
        )
        if not state.ranges:
            rows = rows.orderBy(*self.order_by) if self.order_by else rows
            rows.write.parquet(f"{self.path}/{location}", compression=COMPRESSION)
            return [_DataPart(location, state.number + 1, None)]
        if self.order_by and "_range" not in rows.columns:
            rows = with_column_exprs(rows, _range=state.ranges.formula).orderBy(
                "_range", *self.order_by
            )
        else:
            sort_columns = self.order_by or [state.ranges.column]
            rows = _rebalance_by_range(rows, state.ranges).sortWithinPartitions(
                "_range", *sort_columns
            )
        rows.write.partitionBy("_range").parquet(
            f"{self.path}/{location}", compression=COMPRESSION
        )
        ranges = self._ranges_in(location)
        return [_DataPart(location, state.number + 1, ranges)] if ranges else []

    def _ranges_in(self, location: str) -> list[int]:
        names = HadoopPath(self.spark, f"{self.path}/{location}").names()
        return sorted(
            int(name.removeprefix("_range="))
            for name in names
            if name.startswith("_range=")
        )
