"""Pack documents into training sequences of near-equal length by Karmarkar-Karp multiway differencing."""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, struct, xxhash64

from halfspace.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack,
    ranges,
    slice_text_batches,
)
from halfspace.llm.repeats import with_copy_numbers
from halfspace.llm.texts import select_id_and_text
from halfspace.llm.tokenizer import Encoder
from halfspace.operators.skew import repartition_evenly

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"

# A window's load (total item size) and the indices of its items.
Window = tuple[int, tuple[int, ...]]


def _merge_partitions(
    left: list[Window], right: list[Window], num_windows: int
) -> list[Window]:
    """Merge two partial partitions, pairing the most loaded windows of one with the least loaded of the other.

    Both inputs are sorted by descending load and omit empty windows.
    """
    overlap = max(0, len(left) + len(right) - num_windows)
    left_split = len(left) - overlap
    right_split = len(right) - overlap
    merged = [
        (a[0] + b[0], a[1] + b[1])
        for a, b in zip(left[left_split:], reversed(right[right_split:]), strict=True)
    ]
    return sorted(
        left[:left_split] + right[:right_split] + merged,
        key=itemgetter(0),
        reverse=True,
    )


def partition_by_differencing(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items into ``num_windows`` balanced windows, sorted by descending load.

    Each item starts in its own partition, and the two most imbalanced partitions are merged until one remains.
    """
    heap = [(-size, item, [(size, (item,))]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    tiebreaker = count(len(sizes))
    while len(heap) > 1:
        merged = _merge_partitions(
            heapq.heappop(heap)[2], heapq.heappop(heap)[2], num_windows
        )
        min_load = merged[-1][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_load - merged[0][0], next(tiebreaker), merged))
    return heap[0][2]


def fill_windows(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Bin-pack items into windows of at most ``capacity``, starting from a lower bound on the window count.

    Windows within capacity are final. Items in overflowing windows need at least one extra window, and are
    partitioned again.
    """
    packed, pending = [], list(range(len(sizes)))
    while pending:
        pending_sizes = [sizes[item] for item in pending]
        num_windows = max(
            math.ceil(sum(pending_sizes) / capacity),
            sum(2 * size > capacity for size in pending_sizes),
        )
        partition = [
            (load, tuple(pending[i] for i in items))
            for load, items in partition_by_differencing(pending_sizes, num_windows)
        ]
        packed += [window for window in partition if window[0] <= capacity]
        pending = [
            item for load, items in partition if load > capacity for item in items
        ]
    return packed


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document into pieces of ``capacity`` tokens, plus a shorter piece for any remainder."""
    doc_tokens = np.diff(offsets)
    piece_counts = -(-doc_tokens // capacity)
    doc_idx = parent_indices(piece_counts)
    start = ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    length = np.minimum(capacity, doc_tokens[doc_idx] - start)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_idx],
    }
    return pa.record_batch(
        {**columns, "ids": pack(token_ids.astype("<u4"), lengths_to_offsets(length))}
    )


def _assign_to_sequences(
    pieces: pa.RecordBatch, windows: Sequence[Sequence[int]], id_counter: Iterator[int]
) -> pa.RecordBatch:
    """Order pieces by window, adding a new ``sequence_id`` per window and each piece's ``offset`` within it."""
    piece_counts = np.array([len(window) for window in windows], np.int64)
    pieces = pieces.take(
        np.array([piece for window in windows for piece in window], np.int64)
    )
    piece_starts = lengths_to_offsets(pieces["length"].to_numpy())[:-1]
    sequence_ids = np.repeat(
        np.fromiter(id_counter, np.int64, len(windows)), piece_counts
    )
    offset = piece_starts - np.repeat(
        piece_starts[lengths_to_offsets(piece_counts)[:-1]], piece_counts
    )
    return pieces.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offset)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id`` and pack the tokens into sequences of at most ``capacity``.

    Only documents longer than ``capacity`` are split, into full sequences and a remainder. Documents are shuffled into
    seeded groups of about ``group_size``, and each group's remainders are balanced by differencing, so the result is
    independent of input partitioning. Duplicate rows are spread across groups like distinct rows.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``, ``ids``
    (little-endian unsigned 32-bit integers), ``sequence_id`` (unique, not consecutive) and ``offset`` in that sequence.
    Null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces an empty result.
    """
    if capacity < 1 or group_size < 1:
        raise ValueError("capacity and group_size must be positive")
    encoder = Encoder.load(docs.sparkSession, tokenizer_path, end_id)

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        id_counter = count(key[0].as_py() << 32)
        remainders = []
        for batch in slice_text_batches(batches):
            pieces = _split_documents(
                batch["doc_id"], *encoder.encode(batch["text"], end_id), capacity
            )
            is_full = pieces["length"].to_numpy() == capacity
            yield _assign_to_sequences(
                pieces, np.flatnonzero(is_full)[:, None], id_counter
            )
            remainders.append(pieces.filter(~is_full))
        pieces = pa.concat_batches(remainders)
        yield _assign_to_sequences(
            pieces,
            [
                items
                for _, items in fill_windows(pieces["length"].to_pylist(), capacity)
            ],
            id_counter,
        )

    texts = with_copy_numbers(
        select_id_and_text(docs, id_column, text_column), "doc_id"
    )
    num_groups = max(1, math.ceil(docs.count() / group_size))
    group_key = pmod(xxhash64(lit(seed), "doc_id", "text", "copy"), lit(num_groups))
    repartitioned = repartition_evenly(
        texts.select("doc_id", "text", group_key.alias("group")), "group"
    )
    return (
        repartitioned.sortWithinPartitions("group", "doc_id", "text")
        .groupBy("group")
        .applyInArrow(pack_group, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``piece_lengths`` (for an attention mask) and token ``ids``.

    ``ids`` is padded with ``pad_id`` to ``capacity``, unless its length is already a power of two.
    """
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {int(capacity)} - n_tokens))"
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.length AS piece_lengths",
        "concat(aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)), "
        f"if(bit_count(n_tokens) = 1, X'', {padding})) AS ids",
    )
