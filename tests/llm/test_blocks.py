import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from halfspace.frames import with_column_exprs
from halfspace.llm import blocks
from halfspace.llm.blocks import DocumentBlocks
from halfspace.llm.texts import split_words
from tests.measuring import shuffled_rows
from tests.rows import make_df, values

# Documents consist of integers that serve directly as lookup keys. Every non-empty document contains 7.
NUMBERS = [
    [],
    *([7, *random.Random(seed).choices(range(3000), k=100)] for seed in range(150)),
]
COUNTS = Counter(number for numbers in NUMBERS for number in numbers)


@pytest.fixture
def corpus(spark):
    rows = [
        (doc_id, " ".join(map(str, numbers))) for doc_id, numbers in enumerate(NUMBERS)
    ]
    doc_blocks = DocumentBlocks.of(
        make_df(spark, "doc_id long, text string", rows), block_bytes=1250
    )
    assert 7 * 7 < doc_blocks.count < 8 * 8
    return doc_blocks


def collect_lookup_results(lookup_fn):
    """Return the distinct (key, lookup result) pairs across all blocks."""

    def extract_keys(texts):
        words = split_words(texts)
        return words.values.cast(pa.uint64()).to_numpy(), words.offsets.to_numpy()

    def build_result_table(documents, keys, results):
        return pa.table(
            {"key": keys.view(np.int64), "answer": results.astype(np.float64)}
        )

    result_df = lookup_fn(
        keys_of=extract_keys, use=build_result_table, schema="key long, answer double"
    )
    return set(values(result_df, "key", "nanvl(answer, NULL)"))


@pytest.mark.parametrize(
    "direct_blocks", [blocks.MAX_DIRECT_BLOCKS, 1], ids=["direct", "relayed"]
)
def test_lookups_return_key_frequencies_and_values_to_every_block(
    corpus, direct_blocks, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_DIRECT_BLOCKS", direct_blocks)
    assert collect_lookup_results(corpus.with_frequencies) == set(COUNTS.items())
    lookup_fn = partial(
        corpus.with_values,
        values_for=lambda keys: with_column_exprs(
            keys.filter("key % 2 = 0"), value="key / 2"
        ),
    )
    assert collect_lookup_results(lookup_fn) == {
        (number, None if number % 2 else number / 2) for number in COUNTS
    }


def test_relayed_lookup_limits_shuffle_fan_out(spark, corpus, monkeypatch):
    with shuffled_rows(spark) as direct_counts:
        collect_lookup_results(corpus.with_frequencies)
    monkeypatch.setattr(blocks, "MAX_DIRECT_BLOCKS", 1)
    with shuffled_rows(spark) as relayed_counts:
        collect_lookup_results(corpus.with_frequencies)
    assert max(relayed_counts) <= 8 * 8 * 8 < max(direct_counts) / 5
    # One shuffle for the documents, plus two hops each for requests and responses.
    assert np.count_nonzero(relayed_counts) == 5
