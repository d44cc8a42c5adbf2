import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from halfspace.llm import exact_search, queries
from halfspace.llm.exact_search import top_inner_products
from halfspace.llm.nearest_neighbours import build_index, search_index
from halfspace.llm.small_world import NO_NODE, Graph
from halfspace.llm.statements import HIGHEST_INNER_PRODUCTS_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpus import embeddings, random_vectors, run_sql
from tests.rows import values

INVALID_VECTORS = [
    (None, [1.0, 1.0]),
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
]
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_top_five(scores, query_ids):
    """Return each query's top five neighbours by brute force from a full score matrix indexed by vector ID."""
    return [
        (query_id, rank, int(neighbour_id), scores[query_id, neighbour_id])
        for query_id in query_ids
        for rank, neighbour_id in enumerate(
            [n for n in np.argsort(-scores[query_id], kind="stable") if n != query_id][
                :5
            ],
            1,
        )
    ]


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


def assert_close_to_exact(actual, scores, query_ids):
    exact = brute_force_top_five(scores, query_ids)
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [scores[row[0], row[2]] for row in actual], abs=1e-14
    )
    assert len(
        {row[0:3:2] for row in actual} & {row[0:3:2] for row in exact}
    ) >= 0.95 * len(exact)


def test_tiled_search_with_tree_merge_matches_brute_force_including_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_search, "TILE_QUERIES", 7)
    monkeypatch.setattr(exact_search, "TILE_CANDIDATES", 11)
    vectors = random_vectors(300, 4) / 200
    vectors[::3] = vectors[1]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    quantized = np.floor(256 * vectors.astype(float))
    result_df = top_inner_products(
        df.filter("vec_id % 5 = 0"), df, block_rows=30, fan_in=3
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force_top_five(
        quantized @ quantized.T, range(0, 300, 5)
    )


def test_exact_search_handles_edge_case_vectors(spark):
    large_vectors = [
        (1, [2.0**22, 1 / 256]),
        (2, [2.0**20, 3 / 256]),
        (3, [-1e30, 0.0]),
    ]
    df = embeddings(
        spark,
        [
            *large_vectors,
            *large_vectors,
            (4, [0.0, 0.0]),
            (5, [9.0]),
            (6, []),
            (7, []),
            *INVALID_VECTORS,
        ],
    )
    assert values(
        top_inner_products(df.filter("vec_id NOT BETWEEN 2 AND 4"), df), *RESULT_COLUMNS
    ) == [
        (1, 1, 2, 2**58 + 3),
        (1, 2, 4, 0),
        (1, 3, 3, 1 - 2**63),
        (6, 1, 7, 0),
        (7, 1, 6, 0),
    ]


def test_exact_query_matches_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    assert_same_rows(
        queries.highest_inner_products(spark, dataset_dir),
        run_sql(HIGHEST_INNER_PRODUCTS_SQL, dataset_dir),
    )


def test_graph_layers_shrink_and_have_bounded_degree():
    vectors = random_vectors(700, 8)
    graph = Graph.build(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), degree=8, beam=32
    )
    assert [layer.shape for layer in graph.layers] == [
        (700, 16),
        (87, 8),
        (10, 8),
        (1, 8),
    ]
    for layer in graph.layers:
        for node, row in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in row if neighbour != NO_NODE]
            assert len({node, *neighbours}) == len(neighbours) + 1 and max(row) < len(
                layer
            )
    assert set(graph.layers[0].ravel()) >= set(range(700))


def test_saved_sharded_index_finds_neighbours_in_clustered_data(spark, tmp_path):
    vectors = (
        random_vectors(3000, 32) + 4 * random_vectors(30, 32)[np.arange(3000) // 100]
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    build_index(df, shard_rows=1000).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert values(index_df, "count(*)", "sum(size(members))") == [(3, 3000)]
    result_df = search_index(index_df, df.filter("vec_id % 20 = 0"), block_rows=60)
    assert_close_to_exact(
        values(result_df, *RESULT_COLUMNS),
        cosine_similarity_matrix(vectors),
        range(0, 3000, 20),
    )


def test_approximate_query_has_high_recall(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    actual = values(
        queries.nearest_embeddings(spark, data_dir / "sf0.1"), *RESULT_COLUMNS
    )
    assert_close_to_exact(
        actual,
        cosine_similarity_matrix(np.stack(table["embedding"].to_numpy())),
        range(0, table.num_rows, 50),
    )


def test_index_search_handles_duplicate_and_edge_case_vectors(spark):
    duplicates = [(n, [3.0, 4.0]) for n in range(100, 400)]
    edge_cases = [
        (1, [1e-30, 0.0]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [1.0]),
        (5, [-2.0]),
        (100, [3.0, 4.0]),
    ]
    df = embeddings(spark, [*duplicates, *edge_cases, *INVALID_VECTORS])
    result_df = search_index(
        build_index(df, shard_rows=100), df.filter("vec_id < 100 OR vec_id = 101"), k=3
    )
    assert values(result_df, *RESULT_COLUMNS) == [
        *((1, rank, 99 + rank, pytest.approx(0.6)) for rank in (1, 2, 3)),
        (4, 1, 5, -1),
        (5, 1, 4, -1),
        *(
            (101, rank, neighbour_id, 1)
            for rank, neighbour_id in enumerate((100, 102, 103), 1)
        ),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, candidates_df).collect() == []
        assert search_index(build_index(candidates_df), queries_df).collect() == []
