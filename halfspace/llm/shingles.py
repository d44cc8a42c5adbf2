"""Build word shingle sets ordered by ascending frequency, choosing each set's cheapest prefix for prefix filtering.

If two sets overlap in at least ``a`` shingles, then in any common order their first ``size - a + m`` shingles share at
least ``m`` (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). A larger ``m`` costs more index entries
but leaves fewer candidates to verify, so ``m`` is chosen per document.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from halfspace.llm.arrays import (
    look_up,
    mix64,
    lengths_to_offsets,
    parent_indices,
    sum_by_key,
    slice_text_batches,
)
from halfspace.llm.blocks import DocumentBlocks
from halfspace.llm.texts import Words

_BLOCK_BYTES = 8 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_RANKED_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "prefix_length": pa.int32(),
        "matches": pa.int32(),
        "family": pa.int64(),
        "commonness": pa.float64(),
    }
)


@dataclass(frozen=True)
class Similarity:
    """Similarity settings: sets of ``words``-word shingles match at a Jaccard similarity of ``percent``% or more."""

    words: int = 5
    percent: int = 80
    max_matches: int = 16

    def __post_init__(self) -> None:
        if self.words < 1 or self.max_matches < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words and max_matches must be positive, and percent from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, along with per-text offsets.

        A text with too few words for a shingle is padded so that its words form a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        padding = self.words - 1
        padded = np.zeros(
            len(words.numbers) + (len(word_counts) + 1) * padding, np.uint64
        )
        padded[
            np.arange(len(words.numbers)) + parent_indices(word_counts) * padding
        ] = words.hashes()
        rolling_hash = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.words):
            rolling_hash *= _MULTIPLIER
            rolling_hash += padded[shift : shift + len(rolling_hash)]
        hashes = mix64(rolling_hash)
        starts = words.offsets[:-1] + np.arange(len(word_counts)) * padding
        ends = starts + np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        sets = [
            sum_by_key(hashes[start:end])[0]
            for start, end in zip(starts, ends, strict=True)
        ]
        return np.concatenate(sets), lengths_to_offsets(
            [len(shingles) for shingles in sets]
        )

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap a set of ``size`` shingles needs to meet the similarity threshold."""
        return -(-size * self.percent // 100)

    def cheapest_prefix(self, size: int, frequencies: np.ndarray) -> tuple[int, int]:
        """Return the lowest-cost prefix length and the number of prefix shingles a candidate must match.

        ``frequencies`` is sorted ascending and omits shingles unique to this set. Those fill the start of the prefix
        but are not counted in the returned length. Probing reads one posting per other document containing a prefix
        shingle. Each candidate accounts for ``matches`` of these postings, and verifying it reads the whole set.
        """
        min_overlap = self.least_overlap(size)
        matches = np.arange(1, min(self.max_matches, min_overlap) + 1)
        lengths = len(frequencies) - min_overlap + matches
        posting_counts = np.cumsum(frequencies[: lengths[-1]] - 1, dtype=np.float64)[
            lengths - 1
        ]
        best_idx = np.argmin(
            posting_counts
            + np.minimum(posting_counts // matches, posting_counts[0]) * size
        )
        return int(lengths[best_idx]), int(matches[best_idx])

    def family(self, size: int, shared: np.ndarray, frequencies: np.ndarray) -> int:
        """Return the minimum hash among shingles about as frequent as the last shingle of the shortest prefix.

        Near-duplicates usually share this key. Much more frequent boilerplate cannot group unrelated sets together, so
        a family is never much larger than the number of candidates each of its members already has.
        """
        reference_freq = frequencies[len(frequencies) - self.least_overlap(size)]
        return int(
            shared[
                (frequencies >= reference_freq / 4)
                & (frequencies <= reference_freq * 4)
            ].min()
        )


def build_ranked_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per document with its shingle set's ``size``, ``digest`` and similarity join metadata.

    ``shared`` lists the shingles that also occur in other documents, by ascending corpus frequency. The first
    ``prefix_length`` form the prefix, of which a candidate must share ``matches``. ``commonness`` is the mean
    frequency. These columns and ``family`` are null when too few shingles are shared for a match, as in most documents.
    """

    def summarize_set(shingles: np.ndarray, frequencies: np.ndarray) -> tuple:
        size = len(shingles)
        digest = xxhash.xxh3_128_digest(shingles)
        is_shared = frequencies > 1
        if np.count_nonzero(is_shared) < max(1, similarity.least_overlap(size)):
            return size, digest, None, None, None, None, None
        order = np.flatnonzero(is_shared)[
            np.argsort(frequencies[is_shared], kind="stable")
        ]
        shared = shingles[order].view(np.int64)
        sorted_freqs = frequencies[order]
        prefix = similarity.cheapest_prefix(size, sorted_freqs)
        family = similarity.family(size, shared, sorted_freqs)
        return size, digest, shared, *prefix, family, frequencies.mean(dtype=np.float64)

    def rank_shingles(
        documents: pa.Table, keys: np.ndarray, frequencies: np.ndarray
    ) -> pa.Table:
        keys = keys[frequencies > 1]
        frequencies = frequencies[frequencies > 1]
        rows = []
        for batch in slice_text_batches(documents.to_batches()):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            shingle_freqs = look_up(keys, frequencies, shingles, missing=1)
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets), strict=True
            ):
                rows.append(
                    (
                        doc_id,
                        *summarize_set(shingles[start:end], shingle_freqs[start:end]),
                    )
                )
        return pa.table(
            list(map(pa.array, zip(*rows, strict=True), _RANKED_SETS_SCHEMA.types)),
            _RANKED_SETS_SCHEMA,
        )

    blocks = DocumentBlocks.of(texts, _BLOCK_BYTES)
    return blocks.with_frequencies(
        similarity.shingle_sets,
        rank_shingles,
        from_arrow_schema(_RANKED_SETS_SCHEMA).simpleString(),
    )
