"""Byte-level prediction by partial matching (PPM), with escape method C and exclusion (Moffat, 1990).

A byte is predicted from the longest preceding context in which it was observed. Each longer context costs an escape,
and the bytes that it would have predicted are excluded from the shorter contexts.

Only the deepest edges of the context trie are stored. An n-gram is packed into a 64-bit integer, with the predicted
byte in the low 8 bits and its context above. Masking yields shorter contexts, and summing yields each level's counts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfspace.frames import aggregate, with_column_exprs
from halfspace.llm.arrays import look_up, sum_by_key, unpack
from halfspace.llm.texts import split_words

MIN_ORDER, MAX_ORDER = 2, 7

# Sentinel byte that never occurs in UTF-8. It marks the end of a text and pads the context before its start.
END = 0xFF


def byte_grams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram for each byte and end-of-text marker, along with per-text offsets.

    Texts are normalized by lowercasing ASCII letters and joining words with single spaces.
    """
    data, offsets = unpack(pc.binary_join(split_words(pc.ascii_lower(texts)), " "))
    padded = np.insert(data, np.repeat(offsets, 8), END)
    byte_windows = np.ndarray(len(padded) - 8, ">u8", padded, offset=1, strides=1)
    is_padding = np.zeros(len(byte_windows), bool)
    is_padding[(offsets[1:] + 8 * np.arange(len(texts)))[:, None] + np.arange(1, 8)] = (
        True
    )
    return (byte_windows & _mask(order))[~is_padding], offsets + np.arange(len(offsets))


def _mask(order: int) -> np.uint64:
    return np.uint64((1 << 8 * (order + 1)) - 1)


def _sum_per_context(
    edges: np.ndarray, values: np.ndarray, query_edges: np.ndarray
) -> np.ndarray:
    """For each query edge, sum ``values`` over the edges that share its context."""
    return look_up(
        *sum_by_key(edges >> np.uint64(8), values), query_edges >> np.uint64(8)
    )


def log_probabilities(
    order: int, levels: list[tuple[np.ndarray, np.ndarray]], grams: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte. ``levels[k]`` holds the order-k edges and counts."""
    log_probs = np.zeros(len(grams))
    unresolved = np.ones(len(grams), bool)
    excluded_count = num_excluded_symbols = 0
    for length in range(order, -1, -1):
        (edges, counts), queries = levels[length], grams & _mask(length)
        count = look_up(edges, counts, queries)
        num_symbols = _sum_per_context(edges, np.ones_like(counts), queries)
        escapes = num_symbols - num_excluded_symbols
        total = _sum_per_context(edges, counts, queries) - excluded_count + escapes
        needs_update = unresolved & (escapes > 0)
        log_probs[needs_update] += np.log10(
            np.where(count > 0, count, escapes)[needs_update] / total[needs_update]
        )
        unresolved &= count == 0
        # A symbol seen after a context is also seen after its suffix, so excluding this level covers the longer ones.
        num_excluded_symbols = num_symbols
        if length:
            excluded_count = _sum_per_context(
                edges, look_up(*levels[length - 1], edges & _mask(length - 1)), queries
            )
    return log_probs - np.log10(np.where(unresolved, 256 - num_excluded_symbols, 1))


def gram_log_probabilities(
    trie: DataFrame, order: int, groups: int, grams: DataFrame
) -> DataFrame:
    """Return each ``key`` in ``grams`` with its log10 probability as ``value``, using the counts in ``trie``.

    The trie is partitioned by the last two context bytes, and each subtree is evaluated in one task. A subtree has at
    most 256 ** (order - 1) edges regardless of corpus size. The top two levels, at most 65,536 edges, are broadcast.
    """
    bigrams = aggregate(
        with_column_exprs(trie, key="key & 65535"), ["key"], count="sum(count)"
    ).toArrow()
    bigrams_bc = trie.sparkSession.sparkContext.broadcast(
        (bigrams["key"].to_numpy().view(np.uint64), bigrams["count"].to_numpy())
    )

    def score_group(queries: pa.Table, subtrees: pa.Table) -> pa.Table:
        leaf_level = (
            subtrees["key"].to_numpy().view(np.uint64),
            subtrees["count"].to_numpy(),
        )
        sources = [
            bigrams_bc.value if length < MIN_ORDER else leaf_level
            for length in range(order + 1)
        ]
        levels = [
            sum_by_key(edges & _mask(length), counts)
            for length, (edges, counts) in enumerate(sources)
        ]
        log_probs = log_probabilities(
            order, levels, queries["key"].to_numpy().view(np.uint64)
        )
        return pa.table({"key": queries["key"], "value": log_probs})

    group_key = expr(f"pmod(xxhash64(shiftright(key, 8) & 65535), {groups})")
    query_groups, trie_groups = (
        df.withColumn("group", group_key).groupBy("group") for df in (grams, trie)
    )
    return query_groups.cogroup(trie_groups).applyInArrow(
        score_group, "key long, value double"
    )
