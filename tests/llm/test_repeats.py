from collections import Counter

import pytest
from pyspark.sql.functions import desc

from halfspace.llm import repeats
from halfspace.llm.blocks import DocumentBlocks
from halfspace.llm.repeats import deduplicate_by_id, with_copy_numbers
from halfspace.llm.vectors import VectorBlocks
from tests.measuring import shuffled_rows
from tests.rows import values


@pytest.fixture
def crowded(spark):
    """Return 9000 skewed rows: 100 with unique IDs, 100 with null IDs and the rest with the hot key -1."""
    doc_id_expr = "CASE WHEN id < 100 THEN id WHEN id >= 200 THEN -1 END AS doc_id"
    return spark.range(9000, numPartitions=4).selectExpr(
        doc_id_expr, "lpad(id, 4, '0') AS text", "array(double(id)) AS v"
    )


@pytest.mark.parametrize("broadcast_rows", [0, repeats.MAX_BROADCAST_ROWS])
def test_hot_key_is_deduplicated_before_shuffle(
    spark, crowded, broadcast_rows, monkeypatch
):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_ROWS", broadcast_rows)
    with shuffled_rows(spark) as rows_per_stage:
        deduplicated_rows = values(
            deduplicate_by_id(crowded, "doc_id", desc("text")), "doc_id", "text"
        )
    assert deduplicated_rows == [(-1, "8999"), *((n, f"{n:04}") for n in range(100))]
    assert max(rows_per_stage) <= 104


@pytest.mark.parametrize("broadcast_rows", [0, repeats.MAX_BROADCAST_ROWS])
def test_duplicates_are_numbered_without_shuffling_to_one_partition(
    spark, crowded, broadcast_rows, monkeypatch
):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_ROWS", broadcast_rows)
    with shuffled_rows(spark) as rows_per_stage:
        rows = values(
            with_copy_numbers(crowded.select("doc_id"), "doc_id"),
            "doc_id",
            "copy",
            "spark_partition_id()",
        )
    counts_by_id = {-1: 8800, **dict.fromkeys(range(100), 1), None: 100}
    assert [row[:2] for row in rows] == [
        (doc_id, n) for doc_id, count in counts_by_id.items() for n in range(count)
    ]
    assert max(rows_per_stage) < 250
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 3000


def test_hot_key_does_not_skew_document_blocks(crowded):
    blocks = DocumentBlocks.of(crowded.select("doc_id", "text"), block_bytes=360)
    assert max(values(blocks.rows.groupBy("block").count(), "count")) < 25


def test_hot_key_does_not_skew_vector_blocks(crowded):
    blocks = VectorBlocks.of(crowded, "doc_id", "v", block_rows=1000)
    members = values(blocks.rows.selectExpr("inline(members)"), "id", "vector")
    assert members == [(-1, [200]), *((n, [n]) for n in range(100))]


def test_deduplicates_vectors_with_same_id_and_different_dimensions(spark):
    df = spark.range(2).selectExpr("7 AS vec_id", "array_repeat(1D, int(id) + 1) AS v")
    assert values(
        VectorBlocks.of(df, "vec_id", "v", block_rows=8).rows, "dimension"
    ) == [1]
