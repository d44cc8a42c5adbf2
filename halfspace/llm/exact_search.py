"""Exact top-k search by integer inner product: tiled matrix products, partial selection and a merge tree."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfspace.frames import aggregate, with_column_exprs
from halfspace.llm.arrays import lengths_to_offsets
from halfspace.llm.vectors import VectorBlocks, as_matrix, join_queries_to_shards

# A tile's score matrix takes 4 MB, so it fits in the CPU cache.
TILE_QUERIES, TILE_CANDIDATES = 256, 2048

_INT64_MAX = np.iinfo(np.int64).max
_NO_SCORE = np.iinfo(np.int64).min


def _quantize(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Quantize each component to ``floor(scale * x)``, keeping the values as doubles."""
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(vectors * scale))


def _exact_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if the norm product is below 2 ** 52 and integers otherwise."""
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (queries @ candidates.T).astype(np.int64)
        query_norms = np.linalg.norm(queries, axis=1)
        candidate_norms = np.linalg.norm(candidates, axis=1)
        if query_norms.max() * candidate_norms.max() < 2.0**52:
            return scores
        exceeds_precision = np.outer(query_norms, candidate_norms) >= 2.0**52
    for query, candidate in np.argwhere(exceeds_precision):
        exact_score = sum(
            int(a) * int(b)
            for a, b in zip(queries[query], candidates[candidate], strict=True)
        )
        scores[query, candidate] = max(-_INT64_MAX, min(_INT64_MAX, exact_score))
    return scores


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` highest scores in each row and their ids, unsorted. Ties go to the lower column index."""
    ids = np.broadcast_to(ids, scores.shape)
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    mask = scores >= threshold
    tie_rows = np.flatnonzero(np.count_nonzero(mask, axis=1) > k)
    above = scores[tie_rows] > threshold[tie_rows]
    tied = scores[tie_rows] == threshold[tie_rows]
    mask[tie_rows] = above | (
        tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
    return scores[mask].reshape(-1, k), ids[mask].reshape(-1, k)


def _top_k_for_tile(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    shard: np.ndarray,
    k: int,
) -> pa.Array:
    """Return a shard's top ``k`` candidates for each query in a tile.

    ``ids`` must be in ascending order. ``cost`` is the negated score, so an ascending sort puts the best match first.
    """
    partial_top_k = []
    for start in range(0, len(ids), TILE_CANDIDATES):
        tile = slice(start, start + TILE_CANDIDATES)
        scores = _exact_inner_products(queries, shard[tile])
        scores[query_ids[:, None] == ids[tile]] = _NO_SCORE
        partial_top_k.append(_select_top_k(scores, ids[tile], k))
    scores, top_ids = _select_top_k(
        *map(np.hstack, zip(*partial_top_k, strict=True)), k
    )
    is_valid = scores != _NO_SCORE
    entries = pa.StructArray.from_arrays(
        [-scores[is_valid], top_ids[is_valid]], names=["cost", "vec_id"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_valid.sum(axis=1)).astype(np.int32), entries
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 4096,
    fan_in: int = 8,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, quantizing components to ``floor(scale * x)``.

    Every query block is scored against every candidate shard. Each query's per-shard results are merged ``fan_in`` at a
    time until one list remains, so no step holds more than ``fan_in * k`` entries per query.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``. Ties go to the smaller id, and a query gets
    fewer rows if there are fewer candidates. Self-matches (same id) are excluded, and only vectors of equal dimension
    are compared. Null ids, null vectors and vectors with a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the minimum vector. Scores that overflow 64 bits are clipped. Other columns are ignored.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, shard_rows, query_rows in zip(
                batch["block"], batch["members"], batch["queries"], strict=True
            ):
                (ids, shard), (query_ids, query_vectors) = as_matrix(
                    shard_rows
                ), as_matrix(query_rows)
                shard = _quantize(shard, scale)
                query_vectors = _quantize(query_vectors, scale)
                for start in range(0, len(query_ids), TILE_QUERIES):
                    tile = slice(start, start + TILE_QUERIES)
                    top_k = _top_k_for_tile(
                        query_ids[tile], query_vectors[tile], ids, shard, k
                    )
                    columns = [query_ids[tile], pa.repeat(shard_id, len(top_k)), top_k]
                    yield pa.record_batch(columns, names=["query_id", "branch", "best"])

    query_blocks, shards = (
        VectorBlocks.of(df, id_column, vector_column, block_rows)
        for df in (queries, candidates)
    )
    schema = "query_id long, branch int, best array<struct<cost: long, vec_id: long>>"
    top_k_lists = join_queries_to_shards(query_blocks, shards).mapInArrow(
        search_shards, schema
    )
    branch_count = shards.count
    while branch_count > 1:
        merge_expr = f"slice(sort_array(flatten(collect_list(best))), 1, {int(k)})"
        top_k_lists = aggregate(
            with_column_exprs(top_k_lists, branch=f"branch DIV {int(fan_in)}"),
            ["query_id", "branch"],
            best=merge_expr,
        )
        branch_count = math.ceil(branch_count / fan_in)
    ranked = top_k_lists.selectExpr(
        "query_id", "posexplode(sort_array(best)) AS (place, entry)"
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "entry.vec_id", "-entry.cost AS score"
    )
