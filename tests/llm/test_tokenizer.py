import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfspace.llm.tokenizer import Encoder, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, TOKENIZER_PATH, documents, token_ids
from tests.rows import values

# Synthetic fragments that combine to exercise both valid and invalid text split boundaries.
_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aZé×÷ж中😀'.,<|>!_19\u0301",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.load(spark, TOKENIZER_PATH)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=24).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    assert encode_to_lists(encoder, texts) == [token_ids(text, 7) for text in texts]


def test_tokenizer_without_split_rules_encodes_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Encoder.load(spark, path)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert encoder.loaded.rules is None
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_to_lists(encoder, texts) == [
        [*encoding.ids, 7] for encoding in expected
    ]


def test_token_count_includes_eos_for_every_row(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None)]
    counts_df = count_tokens(documents(spark, rows), TOKENIZER_PATH, ["doc_id", "a.b"])
    assert values(counts_df, "doc_id", "n_tokens") == sorted(
        (doc_id, len(token_ids(text, 0))) for doc_id, text in rows
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupted_df = spark.range(1).selectExpr("id", "CAST(X'61FF62' AS STRING) AS text")
    assert values(count_tokens(corrupted_df, TOKENIZER_PATH, ["id"]), "n_tokens") == [
        len(token_ids("a\ufffdb", 0))
    ]
