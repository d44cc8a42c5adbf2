"""Join each document's words, shingles or byte n-grams to corpus-wide tables that are too large to broadcast.

Exploding to one row per n-gram would shuffle many times the corpus size. Instead, documents are hash-partitioned into
blocks of a few megabytes. Each block sends its distinct keys as packed lookup requests to the buckets that own them and
receives the values in response. A bucket receives each key at most once per block, which limits skew from hot keys.

In a very large corpus, all-to-all messages between blocks and buckets would contain very few keys each. In that case the
blocks form a square grid, and each grid row routes through relays that each merge its requests for one column of buckets.
With 12 million blocks, each block then sends 3500 messages containing hundreds of keys each.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from halfspace.frames import with_column_exprs
from halfspace.llm.arrays import (
    look_up,
    mix64,
    pack,
    run_offsets,
    sum_by_key,
    slice_text_batches,
    unpack,
)
from halfspace.llm.repeats import deduplicate_by_id

# Maps texts to a flat array of their 64-bit keys and the offsets of each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Maps a block's rows, its distinct keys and their lookup values to the block's result.
LookupResultHandler = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]

# Above this block count, the overhead of many small messages exceeds the cost of routing through relays.
MAX_DIRECT_BLOCKS = 1 << 15

_MIN_BLOCK_BYTES = 256 << 10
_RESPONSE_SCHEMA = "block long, bucket long, answers binary"


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))


def partition_by_bucket(
    keys: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` by bucket, the ids of the non-empty buckets, and their offsets."""
    bucket_ids = assign_buckets(keys, buckets)
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    return order, bucket_ids[order[offsets[:-1]]].astype(np.int64), offsets


def key_counts(
    documents: pa.Table, keys_of: KeyExtractor
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in ``documents`` and their occurrence counts."""
    partial_counts = [
        sum_by_key(keys_of(batch["text"])[0])
        for batch in slice_text_batches(documents.to_batches())
    ]
    return sum_by_key(*map(np.concatenate, zip(*partial_counts, strict=True)))


def count_keys(texts: DataFrame, keys_of: KeyExtractor, buckets: int) -> DataFrame:
    """Return ``key`` and ``count`` for every key in the ``text`` column, using map-side aggregation before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, counts = key_counts(pa.table(batch), keys_of)
            order, bucket_ids, offsets = partition_by_bucket(keys, buckets)
            columns = {
                "keys": pack(keys[order], offsets),
                "counts": pack(counts[order].astype(np.uint32), offsets),
            }
            yield pa.record_batch({"bucket": bucket_ids, **columns})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            batch_keys = unpack(batch["keys"], np.uint64)[0]
            batch_counts = unpack(batch["counts"], np.uint32)[0]
            keys, counts = sum_by_key(
                np.concatenate([keys, batch_keys]),
                np.concatenate([counts, batch_counts]),
            )
        yield pa.record_batch({"key": keys.view(np.int64), "count": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_batches, "bucket long, keys binary, counts binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "key long, count long"
    )


def _merge_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in ``requests`` and their totals, summing the ``counts`` column if present."""
    counts = (
        unpack(requests["counts"], np.uint32)[0]
        if "counts" in requests.column_names
        else None
    )
    return sum_by_key(unpack(requests["keys"], np.uint64)[0], counts)


def _build_relay_responses(
    requests: pa.Table, keys: np.ndarray, answers: np.ndarray
) -> pa.Table:
    """Build a response for each client request that a relay merged."""
    lookup_keys, offsets = unpack(requests["keys"], np.uint64)
    responses = pack(look_up(keys, answers, lookup_keys), offsets)
    return pa.table(
        {
            "block": requests["client"],
            "bucket": requests["bucket"],
            "answers": responses,
        }
    )


@dataclass(frozen=True)
class _LookupClients:
    """Client side of a distributed lookup: each ``block`` of ``rows`` requests the keys that ``tally`` extracts and counts.

    For relays, ``rows`` holds the requests from their ``clients``.
    """

    rows: DataFrame
    tally: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    buckets: int
    with_counts: bool
    clients: Self | None = None

    def requests(self, key_type: type) -> DataFrame:
        """Build one request row per (block, bucket) pair that has keys."""
        count_fn = self.tally
        buckets = self.buckets
        with_counts = self.with_counts

        def build_requests(rows: pa.Table) -> pa.Table:
            keys, counts = count_fn(rows)
            order, bucket_ids, offsets = partition_by_bucket(keys, buckets)
            columns = {"keys": pack(keys[order].astype(key_type), offsets)}
            if with_counts:
                columns["counts"] = pack(counts[order].astype(np.uint32), offsets)
            return pa.table(
                {
                    "block": pa.repeat(rows["block"][0], len(bucket_ids)),
                    "bucket": bucket_ids,
                    **columns,
                }
            )

        schema = "block long, bucket long, keys binary" + (
            ", counts binary" if with_counts else ""
        )
        return self.rows.groupBy("block").applyInArrow(build_requests, schema)

    def relays(self) -> Self:
        """Build relays that each merge one bucket's requests from ``buckets`` blocks, making a relay the size of a block.

        A relay's key hashes are congruent modulo ``buckets``, so they map to only ``buckets`` of the ``buckets ** 2`` buckets.
        """
        rows = with_column_exprs(
            self.requests(np.uint64),
            client="block",
            block=f"block - block % {self.buckets} + bucket",
        )
        return type(self)(
            rows.repartition("block"),
            _merge_requests,
            self.buckets**2,
            self.with_counts,
            clients=self,
        )

    def deliver(
        self,
        answers: DataFrame,
        value_type: type,
        use: LookupResultHandler,
        schema: str,
    ) -> DataFrame:
        """Route bucket responses back to the requesting document blocks and apply ``use`` to each block."""
        if self.clients is None:
            return self._receive(answers, value_type, use, schema)
        relay_responses = self._receive(
            answers, value_type, _build_relay_responses, _RESPONSE_SCHEMA
        )
        return self.clients.deliver(relay_responses, value_type, use, schema)

    def _receive(
        self,
        answers: DataFrame,
        value_type: type,
        use: LookupResultHandler,
        schema: str,
    ) -> DataFrame:
        """Cogroup blocks with their responses and apply ``use``. Responses omit keys, so these are recomputed in request order."""
        count_fn, buckets = self.tally, self.buckets

        def handle_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            keys = count_fn(rows)[0]
            values = unpack(responses.sort_by("bucket")["answers"], value_type)[0]
            return use(rows, keys[partition_by_bucket(keys, buckets)[0]], values)

        return (
            self.rows.groupBy("block")
            .cogroup(answers.groupBy("block"))
            .applyInArrow(handle_responses, schema)
        )


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned by id into ``count`` blocks. There are as many buckets as blocks.

    Rows with a null id are dropped. The rest are deduplicated by id, keeping the text that sorts last.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, texts: DataFrame, block_bytes: int) -> Self:
        spark = texts.sparkSession
        texts = deduplicate_by_id(texts, "doc_id", desc("text"))
        total_bytes = texts.selectExpr(
            "coalesce(sum(octet_length(text) + 32L), 1)"
        ).first()[0]
        min_blocks = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / _MIN_BLOCK_BYTES),
        )
        num_blocks = max(math.ceil(total_bytes / block_bytes), min_blocks)
        return cls(
            texts.withColumn(
                "block", pmod(xxhash64("doc_id"), lit(num_blocks))
            ).repartition("block"),
            num_blocks,
        )

    def with_frequencies(
        self, keys_of: KeyExtractor, use: LookupResultHandler, schema: str
    ) -> DataFrame:
        """Call ``use(documents, keys, frequencies)`` for each block with the corpus-wide frequencies of its keys.

        Keys are truncated to 32 bits within a bucket. About 1 in 4000 collides with another key and is overcounted,
        consistently across all blocks. Frequencies are never underestimated.
        """

        def build_responses(requests: pa.Table) -> pa.Table:
            keys, offsets = unpack(requests["keys"], np.uint32)
            key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
            totals = np.bincount(key_indices, unpack(requests["counts"], np.uint32)[0])[
                key_indices
            ]
            return requests.select(["block", "bucket"]).append_column(
                "answers", pack(totals.astype("f4"), offsets)
            )

        clients = self._askers(keys_of, with_counts=True)
        responses = (
            clients.requests(np.uint32)
            .groupBy("bucket")
            .applyInArrow(build_responses, _RESPONSE_SCHEMA)
        )
        return clients.deliver(responses, np.float32, use, schema)

    def with_values(
        self,
        keys_of: KeyExtractor,
        values_for: Callable[[DataFrame], DataFrame],
        use: LookupResultHandler,
        schema: str,
    ) -> DataFrame:
        """Call ``use(documents, keys, values)`` for each block, with NaN for keys that have no value.

        ``values_for`` takes a DataFrame of the corpus's distinct keys and returns ``key`` and ``value`` for a subset.
        """
        clients = self._askers(keys_of, with_counts=False)
        buckets = clients.buckets

        def get_distinct_keys(requests: pa.Table) -> pa.Table:
            return pa.table({"key": _merge_requests(requests)[0].view(np.int64)})

        def partition_values(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch["key"].to_numpy().view(np.uint64)
                values = batch["value"].to_numpy()
                order, bucket_ids, offsets = partition_by_bucket(keys, buckets)
                columns = {
                    "keys": pack(keys[order], offsets),
                    "values": pack(values[order], offsets),
                }
                yield pa.record_batch({"bucket": bucket_ids, **columns})

        def build_responses(requests: pa.Table, lookup: pa.Table) -> pa.Table:
            lookup_keys, offsets = unpack(requests["keys"], np.uint64)
            results = look_up(
                unpack(lookup["keys"], np.uint64)[0],
                unpack(lookup["values"], np.float64)[0],
                lookup_keys,
                np.nan,
            )
            return requests.select(["block", "bucket"]).append_column(
                "answers", pack(results, offsets)
            )

        requests = clients.requests(np.uint64).repartition("bucket").groupBy("bucket")
        values = values_for(
            requests.applyInArrow(get_distinct_keys, "key long")
        ).select("key", "value")
        lookup = values.mapInArrow(
            partition_values, "bucket long, keys binary, values binary"
        ).groupBy("bucket")
        return clients.deliver(
            requests.cogroup(lookup).applyInArrow(build_responses, _RESPONSE_SCHEMA),
            np.float64,
            use,
            schema,
        )

    def _askers(self, keys_of: KeyExtractor, with_counts: bool) -> _LookupClients:
        """Return the lookup clients: the blocks themselves, or relays above ``MAX_DIRECT_BLOCKS``. Both give the same results."""
        count_fn = partial(key_counts, keys_of=keys_of)
        if self.count <= MAX_DIRECT_BLOCKS:
            return _LookupClients(self.rows, count_fn, self.count, with_counts)
        return _LookupClients(
            self.rows, count_fn, math.ceil(math.sqrt(self.count)), with_counts
        ).relays()
