"""Approximate nearest neighbour search by cosine similarity, merging results from one small-world graph per shard."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from halfspace.llm.arrays import mix64, lengths_to_offsets, parent_indices, ranges
from halfspace.llm.small_world import NO_NODE, INSERT_BATCH_SIZE, Graph
from halfspace.llm.vectors import VectorBlocks, as_matrix, join_queries_to_shards
from halfspace.operators.ordering import top_k_per_group
from halfspace.sources.scratch import materialize


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two so squaring cannot overflow or underflow. Cosines stay bit-identical."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _norms(vectors)[:, None]).astype(np.float32)


def _build_graphs(
    degree: int, beam: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a graph per shard from deduplicated unit vectors, as many identical nodes would link only to each other."""
    for batch in batches:
        for row_idx, members in enumerate(batch["members"]):
            ids, vectors = as_matrix(members)
            directions, first_idx, inverse = np.unique(
                _unit_vectors(_rescale(vectors)), True, True, axis=0
            )
            order = np.argsort(mix64(ids[first_idx]))
            graph = Graph.build(directions[order], degree, beam)
            shard = batch.slice(row_idx, 1).append_column(
                "degree", pa.array([degree], pa.int32())
            )
            shard = shard.append_column(
                "nodes", pa.array([np.argsort(order)[inverse].astype("<i4").tobytes()])
            )
            yield shard.append_column(
                "layers",
                pa.array([[links.astype("<i4").tobytes() for links in graph.layers]]),
            )


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 8192,
    degree: int = 16,
    beam: int = 64,
) -> DataFrame:
    """Build the vector index as a DataFrame with one row per shard, which can be persisted and searched later.

    Each row holds the shard's ``members``, their graph nodes in ``nodes``, and a flattened adjacency array per layer in
    ``layers``. Null ids and vectors that are null, zero or have a null or non-finite component are dropped. Duplicate
    ids keep their smallest vector. Other columns are ignored, and empty input produces an empty index.
    """
    if not 2 <= degree <= beam:
        raise ValueError("degree must be at least 2 and at most beam")
    shards = VectorBlocks.of(
        vectors, id_column, vector_column, shard_rows, nonzero=True
    ).rows
    schema = (
        StructType(list(shards.schema))
        .add("degree", IntegerType())
        .add("nodes", BinaryType())
    )
    graphs = shards.mapInArrow(
        partial(_build_graphs, degree, beam),
        schema.add("layers", ArrayType(BinaryType())),
    )
    return materialize(graphs)


def _search_shard(
    row: dict[str, pa.Scalar], k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    """Retrieve candidates from one shard's graph and score them by exact cosine similarity."""
    (ids, vectors), (query_ids, queries) = as_matrix(row["members"]), as_matrix(
        row["queries"]
    )
    vectors = _rescale(vectors)
    queries = _rescale(queries)
    norms = _norms(vectors)
    query_norms = _norms(queries)
    nodes = np.frombuffer(row["nodes"].as_py(), "<i4")
    degree = row["degree"].as_py()
    by_node = np.argsort(nodes, kind="stable")
    sizes = np.bincount(nodes)
    offsets = lengths_to_offsets(sizes)[:-1]
    layers = [
        np.frombuffer(links, "<i4").reshape(-1, degree if level else 2 * degree)
        for level, links in enumerate(row["layers"].as_py())
    ]
    graph = Graph(_unit_vectors(vectors[by_node[offsets]]), layers)
    for start in range(0, len(queries), INSERT_BATCH_SIZE):
        # Fetch two extra candidates: one may be the query itself, and float32 rounding may swap the last two.
        candidates = graph.search(
            _unit_vectors(queries[start : start + INSERT_BATCH_SIZE]), max(beam, k + 2)
        )[:, : k + 2]
        counts = np.where(
            candidates == NO_NODE, 0, np.minimum(sizes[candidates], k + 1)
        )
        query_idx = start + parent_indices(counts.sum(axis=1))
        vec_idx = by_node[ranges(offsets[candidates].ravel(), counts.ravel())]
        scores = (queries[query_idx] * vectors[vec_idx]).sum(axis=1) / (
            query_norms[query_idx] * norms[vec_idx]
        )
        hits = pa.record_batch(
            {"query_id": query_ids[query_idx], "vec_id": ids[vec_idx], "score": scores}
        )
        yield hits.filter(query_ids[query_idx] != ids[vec_idx])


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam: int = 128,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``score`` is the exact cosine similarity in double precision, with ties broken by the smaller id. A wider ``beam``
    improves recall. Self-matches are excluded and only vectors of the same dimension are compared, so a query may have
    fewer than ``k`` results. Invalid and duplicate queries are handled as in :func:`build_index`.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from _search_shard(
                    {name: batch[name][row_idx] for name in batch.column_names}, k, beam
                )

    shards = VectorBlocks(
        index, index.selectExpr("coalesce(max(block), 0) + 1").first()[0]
    )
    query_blocks = VectorBlocks.of(
        queries, id_column, vector_column, block_rows, nonzero=True
    )
    hits = join_queries_to_shards(query_blocks, shards).mapInArrow(
        search_batches, "query_id long, vec_id long, score double"
    )
    top_hits = top_k_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")
