from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfspace.llm import queries
from halfspace.llm.packing import (
    assemble_sequences,
    partition_by_differencing,
    fill_windows,
    pack_documents,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_PATH,
    documents,
    random_text,
    token_ids,
    unpack_token_ids,
)
from tests.rows import values


def assert_contiguous(chunks, group_col, offset_col, capacity=None):
    groups = defaultdict(list)
    for chunk in chunks:
        groups[chunk[group_col]].append((chunk[offset_col], chunk.length))
    for spans in groups.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert capacity is None or sum(lengths) <= capacity


def test_differencing_matches_known_partitions():
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)] == [
        16,
        14,
    ]
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)] == [
        11,
        11,
        8,
    ]


def test_adds_windows_when_capacity_is_exceeded():
    assert [
        len(fill_windows([8, 7, 6, 5, 4], capacity)) for capacity in (30, 16, 15, 8)
    ] == [1, 2, 3, 5]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_assigns_each_item_to_one_window_within_capacity(sizes):
    windows = fill_windows(sizes, 20)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(sizes))
    )
    assert all(
        load == sum(sizes[item] for item in items) <= 20 for load, items in windows
    )


def test_packs_each_token_once_regardless_of_partitioning(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(0, 30_000),
                " a" * 127,
                *(random_text(n, n) for n in range(80)),
            ]
        )
    )
    docs = documents(spark, list(texts.items()))
    packed = pack_documents(docs, TOKENIZER_PATH, 1, capacity=64, group_size=20)
    chunks = packed.collect()
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        tokens_by_doc[chunk.doc_id] += unpack_token_ids(chunk.ids)
    assert tokens_by_doc == {
        doc_id: token_ids(text, 1) for doc_id, text in texts.items()
    }
    assert all(
        chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
        and 4 * chunk.length == len(chunk.ids)
        for chunk in chunks
    )
    assert_contiguous(chunks, "doc_id", "start")
    assert_contiguous(chunks, "sequence_id", "offset", capacity=64)
    assert_same_rows(
        pack_documents(
            docs.repartition(7), TOKENIZER_PATH, 1, capacity=64, group_size=20
        ),
        packed,
    )


def test_packs_duplicate_rows_and_rows_with_null_ids(spark):
    docs = documents(spark, [(1, "a b")] * 50 + [(None, None)] * 2)
    chunks = pack_documents(docs, TOKENIZER_PATH, 1, capacity=8, group_size=2)
    assert values(chunks, "doc_id", "length") == [(1, 3)] * 50 + [(None, 1)] * 2
    assert_contiguous(chunks.collect(), "sequence_id", "offset", capacity=8)


@pytest.mark.parametrize("different_texts", [1000, 1])
def test_null_and_duplicate_ids_do_not_skew_groups(spark, different_texts):
    docs = documents(
        spark, [(n % 2 or None, f"text {n % different_texts}") for n in range(1000)]
    )
    chunks = pack_documents(docs, TOKENIZER_PATH, 1, capacity=64, group_size=100)
    group_sizes = values(
        chunks.selectExpr("shiftright(sequence_id, 32) AS dealt")
        .groupBy("dealt")
        .count(),
        "count",
    )
    assert sum(group_sizes) == 1000 and max(group_sizes) < 150


def test_exact_multiple_of_capacity_leaves_no_remainder_chunk(spark):
    chunks = pack_documents(
        documents(spark, [(1, "a b c")]), TOKENIZER_PATH, 1, capacity=2
    )
    assert values(chunks, "start", "length", "offset") == [(0, 2, 0), (2, 2, 0)]


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_PATH, 1).collect() == []


def test_pads_sequences_unless_length_is_power_of_two(spark):
    chunks = pack_documents(
        documents(spark, [(1, "a b c"), (2, "a b c d")]), TOKENIZER_PATH, 1, capacity=7
    )
    assert [
        unpack_token_ids(ids)
        for ids in values(assemble_sequences(chunks, 0, capacity=7), "ids")
    ] == [
        token_ids("a b c", 1),
        [*token_ids("a b c d", 1), 0, 0],
    ]


def test_packs_corpus_with_low_padding_overhead(spark, data_dir):
    chunks = queries.packed_pieces(spark, data_dir / "sf0.01").collect()
    assert_contiguous(chunks, "sequence_id", "offset", capacity=2048)
    assert sum(chunk.length for chunk in chunks) > 0.97 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )
