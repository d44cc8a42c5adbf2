"""Token ids as raw binary shards, with a minimal perfect hash index for constant-time access by document id.

A store is a directory with the following layout (binary files are little-endian):

``shards/*.ids``
    Token ids, 16 or 32 bits each, concatenated without delimiters in ascending ``doc_id`` order.
``index/*.mph``
    One index partition: a 32-bit pilot per group of keys, then one ``SLOT_DTYPE`` record per document.
``keys/*/``
    The stored document ids as Parquet, since a perfect hash cannot enumerate its keys.
``manifest.json``
    The token dtype and the committed files, in order. It is written last.

Every task attempt writes to new file names, so a failed or retried task cannot corrupt a committed file.
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, desc

from halfspace.frames import aggregate, quoted
from halfspace.llm import perfect_hash
from halfspace.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    pack,
    run_offsets,
    slice_text_batches,
)
from halfspace.llm.repeats import deduplicate_by_id
from halfspace.llm.texts import select_id_and_text
from halfspace.llm.tokenizer import Encoder
from halfspace.operators.skew import repartition_evenly
from halfspace.sources.files import HadoopPath, resolve_uri
from halfspace.sources.scratch import materialize

# ``shard`` is the random number in a shard's file name; ``offset`` and ``n_tokens`` are measured in tokens.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
PILOT_DTYPE = np.dtype("<i4")

_LOCATIONS_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"


def _new_file_number() -> int:
    return uuid.uuid4().int & (1 << 62) - 1


def _shard_uri(folder: str, file_number: int) -> str:
    return f"{folder}/shards/{file_number:016x}.ids"


def _index_uri(folder: str, file_number: int) -> str:
    return f"{folder}/index/{file_number:016x}.mph"


def _open_output(uri: str) -> pa.NativeFile:
    file_system, path = resolve_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)


def _open_input(uri: str) -> pa.NativeFile:
    file_system, path = resolve_uri(uri)
    return file_system.open_input_file(path)


def _read_array(
    file: pa.NativeFile,
    dtype: np.dtype,
    start: int,
    count: int = 1,
    after_bytes: int = 0,
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(
            int(count) * dtype.itemsize, after_bytes + int(start) * dtype.itemsize
        ),
        dtype,
    )


def _index_part(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (perfect_hash.fingerprints(keys) % np.uint64(n_partitions)).astype(np.int64)


def _with_index_part(df: DataFrame, n_partitions: int) -> DataFrame:
    @arrow_udf("long")
    def index_part(keys: pa.Array) -> pa.Array:
        return pa.array(_index_part(keys.to_numpy(), n_partitions))

    return df.withColumn("part", index_part("doc_id"))


@dataclass(frozen=True)
class TokenStore:
    """Read handle for a token store.

    ``shards`` lists (file number, token count) per shard; ``index`` lists (file number, key count) per index partition.
    """

    folder: str
    dtype: str
    shards: list[tuple[int, int]]
    index: list[tuple[int, int]]
    key_table: str

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open the store at an absolute path or URI. Neither this nor :meth:`get` requires a Spark session."""
        with _open_input(f"{folder}/manifest.json") as file:
            return cls(str(folder), **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids using three small reads (pilot, slot, tokens), or None if it is not stored."""
        file_number, n_keys = self.index[_index_part([doc_id], len(self.index))[0]]
        if not n_keys:
            return None
        fingerprints = perfect_hash.fingerprints([doc_id])
        pilot_bytes = perfect_hash.group_count(n_keys) * PILOT_DTYPE.itemsize
        with _open_input(_index_uri(self.folder, file_number)) as file:
            pilots = _read_array(
                file, PILOT_DTYPE, perfect_hash.assign_groups(fingerprints, n_keys)[0]
            )
            slot = _read_array(
                file,
                SLOT_DTYPE,
                perfect_hash.compute_slots(fingerprints, pilots, n_keys)[0],
                after_bytes=pilot_bytes,
            )[0]
        if slot["fingerprint"] != fingerprints[0]:
            return None
        with _open_input(_shard_uri(self.folder, slot["shard"])) as file:
            return _read_array(
                file, np.dtype(self.dtype), slot["offset"], slot["n_tokens"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return spark.read.schema("doc_id long").parquet(
            f"{self.folder}/{self.key_table}"
        )


def _locate(store: TokenStore, lookup_keys: pa.Table) -> pa.Table:
    """Look up each key's shard location, skipping unknown keys. All keys must belong to one index partition."""
    file_number, n_keys = store.index[lookup_keys["part"][0].as_py()]
    keys, slots = np.empty(0, np.int64), np.empty(0, SLOT_DTYPE)
    if n_keys:
        with _open_input(_index_uri(store.folder, file_number)) as file:
            pilots = _read_array(file, PILOT_DTYPE, 0, perfect_hash.group_count(n_keys))
            slots = _read_array(file, SLOT_DTYPE, 0, n_keys, after_bytes=pilots.nbytes)
        keys = lookup_keys["doc_id"].to_numpy()
        fingerprints = perfect_hash.fingerprints(keys)
        slots = slots[
            perfect_hash.compute_slots(
                fingerprints,
                pilots[perfect_hash.assign_groups(fingerprints, n_keys)],
                n_keys,
            )
        ]
        is_stored = slots["fingerprint"] == fingerprints
        keys, slots = keys[is_stored], slots[is_stored]
    return pa.table(
        {
            "doc_id": keys,
            **{name: slots[name].copy() for name in ("shard", "offset", "n_tokens")},
        }
    )


def _read_payloads(
    store: TokenStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the token ids at the given locations, a few megabytes from one shard at a time."""
    cumulative_tokens = accumulate(
        (n_tokens for _, n_tokens in store.shards), initial=0
    )
    shard_start = dict(
        zip(
            (file_number for file_number, _ in store.shards),
            cumulative_tokens,
            strict=False,
        )
    )
    for batch in batches:
        shard, offset, length = (
            batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
        )
        for start, end in pairwise(
            run_offsets(shard + lengths_to_offsets(length)[:-1] // SLICE_BYTES)
        ):
            with _open_input(_shard_uri(store.folder, shard[start])) as file:
                token_ids = [
                    _read_array(file, np.dtype(store.dtype), offset[i], length[i])
                    for i in range(start, end)
                ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][start:end],
                    "start": offset[start:end] + shard_start[shard[start]],
                    "n_tokens": length[start:end],
                    "ids": pack(
                        np.concatenate(token_ids, dtype="<u4"),
                        lengths_to_offsets(length[start:end]),
                    ),
                }
            )


def read_documents(
    store: TokenStore, keys: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Bulk-read documents through the index, returning one row per distinct id and skipping null or unknown ids.

    ``start`` is the document's global token offset in the store, and ``ids`` holds its ``n_tokens`` token ids as
    little-endian unsigned 32-bit integers.
    """
    lookup_keys = (
        keys.select(col(quoted(id_column)).cast("long").alias("doc_id"))
        .dropna()
        .distinct()
    )
    grouped_keys = _with_index_part(lookup_keys, len(store.index)).groupBy("part")
    locations = grouped_keys.applyInArrow(
        lambda group: _locate(store, group), _LOCATIONS_SCHEMA
    )
    sorted_locations = repartition_evenly(locations, "shard").sortWithinPartitions(
        "shard", "offset"
    )
    return sorted_locations.mapInArrow(
        partial(_read_payloads, store),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shards(
    docs: DataFrame, folder: str, encoder: Encoder, eos_id: int, shard_tokens: int
) -> DataFrame:
    """Deduplicate and sort the documents, stream their token ids into shards and return each document's location."""

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        tokens_written = 0
        for batch in slice_text_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"], eos_id)
            yield tokens_written // shard_tokens, batch[
                "doc_id"
            ].to_numpy(), token_ids, offsets
            tokens_written += len(token_ids)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            encode_batches(batches), key=lambda encoded_batch: encoded_batch[0]
        ):
            file_number = _new_file_number()
            with _open_output(_shard_uri(folder, file_number)) as file:
                for _, doc_ids, token_ids, offsets in shard_batches:
                    starts = offsets[:-1] + file.tell() // token_ids.itemsize
                    file.write(token_ids)
                    columns = [
                        doc_ids,
                        np.full(len(doc_ids), file_number),
                        starts,
                        np.diff(offsets),
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "shard", "offset", "n_tokens"]
                    )

    sorted_docs = (
        deduplicate_by_id(docs, "doc_id", desc("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return materialize(sorted_docs.mapInArrow(write_partition, _LOCATIONS_SCHEMA))


def _write_index(
    locations: DataFrame, folder: str, n_partitions: int
) -> list[tuple[int, int]]:
    def write_partition(entries: pa.Table) -> pa.Table:
        fingerprints = perfect_hash.fingerprints(entries["doc_id"].to_numpy())
        n_keys = entries.num_rows
        pilots = perfect_hash.find_pilots(fingerprints)
        slot_indices = perfect_hash.compute_slots(
            fingerprints,
            pilots[perfect_hash.assign_groups(fingerprints, n_keys)],
            n_keys,
        )
        slots = np.empty(n_keys, SLOT_DTYPE)
        slots["fingerprint"][slot_indices] = fingerprints
        for name in ("shard", "offset", "n_tokens"):
            slots[name][slot_indices] = entries[name].to_numpy()
        file_number = _new_file_number()
        with _open_output(_index_uri(folder, file_number)) as file:
            file.write(pilots.astype(PILOT_DTYPE).tobytes() + slots.tobytes())
        return pa.table(
            {"part": entries["part"][:1], "number": [file_number], "size": [n_keys]}
        )

    files = (
        _with_index_part(locations, n_partitions)
        .groupBy("part")
        .applyInArrow(write_partition, "part long, number long, size long")
    )
    files_by_partition = {row.part: (row.number, row.size) for row in files.collect()}
    return [
        files_by_partition.get(partition, (0, 0)) for partition in range(n_partitions)
    ]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = 1 << 29,
    keys_per_index_part: int = 1 << 16,
) -> TokenStore:
    """Tokenize each document without truncation, append ``eos_id`` and write a new store to ``folder``.

    ``folder`` must be on storage shared by the executors. A null or empty text is stored as ``eos_id`` alone. Rows with
    a null id are dropped, duplicate ids keep the text that sorts last, and other columns are ignored. Empty input
    produces an empty store. Only one row per written file is collected to the driver.
    """
    spark = docs.sparkSession
    folder = HadoopPath(spark, folder).uri()
    manifest = HadoopPath(spark, f"{folder}/manifest.json")
    if manifest.exists():
        raise FileExistsError(f"there is a token store in {folder} already")
    encoder = Encoder.load(spark, tokenizer_path, eos_id)
    locations = _write_shards(
        select_id_and_text(docs, id_column, text_column),
        folder,
        encoder,
        eos_id,
        shard_tokens,
    )
    key_table = f"keys/{_new_file_number():016x}"
    locations.select("doc_id").write.parquet(f"{folder}/{key_table}")

    shard_stats = aggregate(
        locations,
        ["shard"],
        first="min(doc_id)",
        documents="count(*)",
        n_tokens="sum(n_tokens)",
    )
    shards = sorted(shard_stats.collect(), key=lambda shard: shard.first)
    n_partitions = max(
        1, math.ceil(sum(shard.documents for shard in shards) / keys_per_index_part)
    )
    index = _write_index(locations, folder, n_partitions)
    shard_list = [(shard.shard, shard.n_tokens) for shard in shards]
    store = TokenStore(folder, encoder.loaded.dtype, shard_list, index, key_table)
    manifest.publish_text(
        json.dumps(
            {name: value for name, value in asdict(store).items() if name != "folder"}
        )
    )
    return store
