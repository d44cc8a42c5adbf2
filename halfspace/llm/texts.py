"""Text sanitization, document selection and word splitting shared by the operators."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from halfspace.frames import quoted
from halfspace.llm.arrays import lengths_to_offsets, whole
from halfspace.llm.repeats import deduplicate_by_id


def sanitize_text(column: str) -> Column:
    """Return the column as ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(quoted(column)).cast("string"), lit(""))).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so input columns cannot collide with an operator's internal columns."""
    return docs.select(
        col(quoted(id_column)).cast("long").alias("doc_id"), sanitize_text(text_column)
    )


def _keyed_rows(docs: DataFrame, id_column: str) -> DataFrame:
    return docs.select(col(quoted(id_column)).alias("doc_id"), struct("*").alias("row"))


def deduplicate_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one full row per id, preferring the text that sorts last and breaking ties by the lowest row hash."""
    order_by = col("row")[text_column].desc(), xxhash64(col("row").cast("string"))
    return deduplicate_by_id(_keyed_rows(docs, id_column), "doc_id", *order_by).select(
        "row.*"
    )


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` whose id appears in the single-column DataFrame ``ids``."""
    return (
        _keyed_rows(docs, id_column)
        .join(ids.toDF("doc_id"), "doc_id", "semi")
        .select("row.*")
    )


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, split on ASCII whitespace (space and U+0009 to U+000D).

    Text ``i`` has the words ``vocabulary[numbers[offsets[i]:offsets[i + 1]]]``, so each distinct word is processed
    only once.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word occurrence, in text order."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.numbers]


def split_words(texts: pa.Array | pa.ChunkedArray) -> pa.LargeListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(whole(texts))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        parts.values.filter(is_word),
    )
