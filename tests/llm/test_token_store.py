import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from halfspace.llm import arrays, perfect_hash, queries
from halfspace.llm.token_store import TokenStore, read_documents, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_PATH,
    documents,
    random_text,
    token_ids,
    unpack_token_ids,
)
from tests.rows import make_df, values
from tests.stopping import losing_shuffle_files

TEXTS = {
    **dict(enumerate(EDGE_CASE_TEXTS)),
    **{10 * n: random_text(n) for n in range(1, 40)},
    -(2**63): "least",
    2**63 - 1: random_text(0, 60_000),
}


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000, 70_000])
def test_hash_is_minimal_and_perfect(size):
    fingerprints = perfect_hash.fingerprints(np.arange(size) * 3 - 5)
    pilots = perfect_hash.find_pilots(fingerprints)
    slots = perfect_hash.compute_slots(
        fingerprints, pilots[perfect_hash.assign_groups(fingerprints, size)], size
    )
    assert sorted(slots) == list(range(size))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("stores") / "a store"
    docs_df = documents(
        spark, [*reversed(TEXTS.items()), (None, "no id"), (10, TEXTS[10]), (20, "")]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "SLICE_BYTES", 500)
        write_token_store(
            docs_df,
            store_dir,
            TOKENIZER_PATH,
            2,
            shard_tokens=1500,
            keys_per_index_part=2,
        )
    return TokenStore.open(store_dir)


def test_shards_contain_exactly_the_token_ids_in_key_order(store):
    assert len(store.shards) > 3
    shard_arrays = [
        np.fromfile(f"{store.folder}/shards/{shard_id:016x}.ids", "<u2")
        for shard_id, _ in store.shards
    ]
    assert np.concatenate(shard_arrays).tolist() == [
        token_id for key in sorted(TEXTS) for token_id in token_ids(TEXTS[key], 2)
    ]


def test_point_lookup_works_without_spark_and_returns_none_for_unknown_keys(store):
    assert {key: store.get(key).tolist() for key in TEXTS} == {
        key: token_ids(text, 2) for key, text in TEXTS.items()
    }
    assert all(store.get(key) is None for key in range(1001, 1200))


def test_batch_read_returns_documents_with_offsets(spark, store):
    keys_df = store.keys(spark).union(
        make_df(
            spark, "doc_id long", [(None,), (10,), *((n,) for n in range(991, 1100))]
        )
    )
    ids = [token_ids(TEXTS[key], 2) for key in sorted(TEXTS)]
    expected = zip(
        sorted(TEXTS),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
        strict=False,
    )
    actual = sorted(read_documents(store, keys_df).collect())
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in actual] == list(expected)


def test_writing_to_existing_store_raises(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), store.folder, TOKENIZER_PATH, 2)


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(documents(spark, []), tmp_path, TOKENIZER_PATH, 2)
    assert store.get(1) is None
    assert store.keys(spark).isEmpty()
    assert read_documents(store, spark.range(3), "id").collect() == []


def test_large_eos_id_widens_token_dtype(spark, tmp_path):
    store = write_token_store(
        documents(spark, [(1, "a")]), tmp_path, TOKENIZER_PATH, 70_000
    )
    assert store.get(1).tolist() == token_ids("a", 70_000)


def test_query_returns_all_document_checksums_after_stage_retries(spark, data_dir):
    rows = (
        pq.read_table(data_dir / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    ids = [np.array(token_ids(row["text"], 2), "<u4") for row in rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        (row["doc_id"] for row in rows),
        offsets,
        map(len, ids),
        map(zlib.crc32, ids),
        strict=False,
    )
    with losing_shuffle_files(spark, seconds=0.3):
        actual = values(
            queries.stored_tokens(spark, data_dir / "sf0.001"),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
    assert actual == list(expected)
