"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer, pre_tokenizers

from halfspace.frames import quoted
from halfspace.llm.arrays import lengths_to_offsets, pack, slice_text_batches, unpack
from halfspace.llm.texts import sanitize_text

# These limits keep each worker's cache of encoded words to about 150 MB.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 48

# The character that represents a space in a byte-level vocabulary.
_SPACE = "Ġ"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_ASCII_LETTER = _byte_set(string.ascii_letters.encode())
_ASCII_VISIBLE = _byte_set(bytes(range(0x21, 0x7F)))
_WORD_SEPARATOR = _byte_set(b" \n")


@dataclass(frozen=True)
class _WordBoundaryRules:
    """Rules for finding safe split points: boundaries that no token of a plain byte-level BPE can span."""

    may_follow_word: np.ndarray
    id_starts_word: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> Self | None:
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        added_chars = set("".join(token.content for token in added_tokens))
        is_supported = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and added_chars.isdisjoint(string.whitespace)
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        if not is_supported:
            return None
        vocabulary = tokenizer.get_vocab()
        id_starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        id_starts_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_SPACE)
            ]
        ] = True
        return cls(
            _WORD_SEPARATOR
            | _byte_set("".join(set(string.punctuation) - added_chars).encode()),
            id_starts_word,
        )

    def word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return offsets where a space or newline follows a visible character, or punctuation follows a Latin letter.

        The preceding character is classified from the two bytes before each offset.
        """
        positions = np.flatnonzero(
            np.frombuffer(
                data[2:].tobytes().translate(self.may_follow_word.tobytes()), bool
            )
        )
        lead_byte = data[positions]
        last_byte = data[1:][positions]
        next_byte = data[2:][positions]
        is_letter = _ASCII_LETTER[last_byte] | (
            (lead_byte == 0xC3) & (last_byte != 0x97) & (last_byte != 0xB7)
        )
        is_visible = _ASCII_VISIBLE[last_byte] | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        )
        return positions[is_letter | (is_visible & _WORD_SEPARATOR[next_byte])] + 2


class _LoadedTokenizer:
    """A process-local tokenizer with a cache of encoded words."""

    def __init__(self, tokenizer_json: bytes, max_extra_id: int) -> None:
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = (
            "<u2"
            if max(max_extra_id, *self.tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self.rules = _WordBoundaryRules.of(self.tokenizer)
        self.memory: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.Array, eos_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.rules:
            is_boundary[self.rules.word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack(data, boundaries).dictionary_encode()
        ids, segment_offsets = unpack(
            self._recall(segments.dictionary).take(segments.indices), self.dtype
        )
        offsets = segment_offsets[np.searchsorted(boundaries, text_offsets)]
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Return the packed token ids of each segment, encoding only the cache misses."""
        cache = self.memory
        cache_keys = segments.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(cache.get, cache_keys)), pa.binary())
        is_miss = cached_ids.is_null()
        misses = segments.filter(is_miss)
        new_ids = self._encode_new(misses.cast(pa.string()))
        if len(cache) < _MAX_CACHED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(misses), _MAX_CACHED_WORD_BYTES
            )
            words, ids = (
                column.filter(is_cacheable).to_numpy(zero_copy_only=False)
                for column in (misses, new_ids)
            )
            cache.update(zip(words, ids, strict=True))
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _encode_new(self, segments: pa.Array) -> pa.Array:
        """Encode uncached segments.

        Plain words are concatenated before encoding, which halves the cost, and split again at their leading spaces.
        """
        if not self.rules:
            return pack(*self._library_ids(segments.to_pylist()))
        is_word = pc.match_substring_regex(segments, r"^ [A-Za-z\x{C0}-\x{7FF}]+$")
        words, non_words = (
            segments.filter(mask).to_numpy(zero_copy_only=False)
            for mask in (is_word, pc.invert(is_word))
        )
        ids, _ = self._library_ids(["".join(batch) for batch in batched(words, 128)])
        word_ids = pack(
            ids, np.append(np.flatnonzero(self.rules.id_starts_word[ids]), len(ids))
        )
        order = np.argsort(is_word.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays(
            [pack(*self._library_ids(list(non_words))), word_ids]
        ).take(np.argsort(order))

    def _library_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self.tokenizer.encode_batch_fast
        ids = [
            encoding.ids
            for batch in batched(texts, 32)
            for encoding in encode(batch, add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(ids), self.dtype), lengths_to_offsets(
            [len(seq) for seq in ids]
        )


@dataclass(frozen=True)
class Encoder:
    """Encodes texts in Spark tasks, matching ``tokenizers`` exactly, without truncating or adding special tokens.

    Where the tokenizer allows it, texts are split at word boundaries and each worker caches the words it encodes,
    which is several times faster. Only the driver needs the tokenizer file; workers parse the broadcast copy lazily.
    """

    shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str, eos_id: int = 0) -> Self:
        return cls(
            spark.sparkContext.broadcast(
                {"arguments": (Path(path).read_bytes(), eos_id)}
            )
        )

    @property
    def loaded(self) -> _LoadedTokenizer:
        """The lazily loaded tokenizer and its cache, kept in the broadcast value so workers reuse them across tasks."""
        state = self.shared.value
        if "loaded" not in state:
            state["loaded"] = _LoadedTokenizer(*state["arguments"])
        return state["loaded"]

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``eos_id`` to each text if it is given.

        Token ids are 16-bit if every possible id fits, otherwise 32-bit.
        """
        return self.loaded.encode(texts, eos_id)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    keep_columns: list[str],
    text_column: str = "text",
) -> DataFrame:
    """Return ``keep_columns`` and ``n_tokens`` for each row, counting one EOS token. Null text is treated as empty."""
    encoder = Encoder.load(docs.sparkSession, tokenizer_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {
                    "kept": batch["kept"],
                    "n_tokens": np.diff(encoder.encode(batch["text"])[1]) + 1,
                }
            )

    input_df = docs.select(
        struct(*map(quoted, keep_columns)).alias("kept"), sanitize_text(text_column)
    )
    schema = StructType([input_df.schema["kept"]]).add("n_tokens", LongType())
    return input_df.mapInArrow(count_partition_tokens, schema).select(
        "kept.*", "n_tokens"
    )
