"""Score documents by code length under a pretrained byte-level model, with a word unigram model as the baseline."""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfspace.frames import project
from halfspace.llm import ppm
from halfspace.llm.arrays import list_sums, look_up, slice_text_batches
from halfspace.llm.blocks import DocumentBlocks, KeyExtractor, count_keys
from halfspace.llm.texts import Words, select_id_and_text, sanitize_text
from halfspace.sources.scratch import materialize_iteration

_BLOCK_BYTES = 16 << 20
_EDGES_PER_TASK = 1 << 19
_SUMS_SCHEMA = "doc_id long, n_keys long, n_found long, total double"

# Key of the end-of-text token appended to every text.
_END_TOKEN = 0


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return np.insert(
        words.hashes(), words.offsets[1:], _END_TOKEN
    ), words.offsets + np.arange(len(words.offsets))


def _sum_values(
    keys_of: KeyExtractor, documents: pa.Table, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Return each document's key count, the number of its keys that have a value, and the sum of those values."""
    sums = []
    for batch in slice_text_batches(documents.to_batches()):
        batch_keys, offsets = keys_of(batch["text"])
        batch_values = look_up(keys, values, batch_keys, np.nan)
        is_found = ~np.isnan(batch_values)
        columns = [
            np.diff(offsets),
            list_sums(is_found, offsets),
            list_sums(np.where(is_found, batch_values, 0), offsets),
        ]
        sums.append(
            pa.record_batch(
                [batch["doc_id"], *columns],
                names=["doc_id", "n_keys", "n_found", "total"],
            )
        )
    return pa.Table.from_batches(sums)


@dataclass(frozen=True)
class LanguageModel:
    """A model stored as two ``key``/``count`` tables: the context trie's byte n-grams and the 64-bit token hashes.

    Both cover all training text, are never pruned and stay distributed. They can be saved and reused on other corpora.
    """

    order: int
    trie: DataFrame
    vocabulary: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4, text_column: str = "text") -> Self:
        """Count contexts of up to ``order`` bytes in all rows, including duplicates. Null text is treated as empty."""
        if not ppm.MIN_ORDER <= order <= ppm.MAX_ORDER:
            raise ValueError(
                f"the order must be from {ppm.MIN_ORDER} to {ppm.MAX_ORDER}"
            )
        texts = docs.select(sanitize_text(text_column))
        bucket_count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        counts = (
            count_keys(texts, keys_of, bucket_count)
            for keys_of in (partial(ppm.byte_grams, order), _hash_tokens)
        )
        return cls(order, *map(materialize_iteration, counts))

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row of scores per document. Tokens are the ASCII-lowercased words plus an end-of-text token.

        ``score`` is the log10 probability of the full text under prediction by partial matching (PPM), and
        ``bits_per_byte`` is the equivalent code length. ``base_score`` is the unigram log10 probability of its
        ``n_tokens`` tokens with add-one smoothing; ``n_known`` of them occur among the ``train_tokens``.

        A text that is null or has no words contains only the end token. Rows with a null id are dropped, and rows are
        deduplicated by id, keeping the maximum text. Other columns are ignored; empty input gives an empty result. A
        model trained on empty input assigns every byte the same probability.
        """
        blocks = DocumentBlocks.of(
            select_id_and_text(docs, id_column, text_column), _BLOCK_BYTES
        )
        extract_ngrams = partial(ppm.byte_grams, self.order)
        subtree_groups = max(
            blocks.count, math.ceil(self.trie.count() / _EDGES_PER_TASK)
        )
        get_ngram_log_probs = partial(
            ppm.gram_log_probabilities, self.trie, self.order, subtree_groups
        )
        ppm_scores = blocks.with_values(
            extract_ngrams,
            get_ngram_log_probs,
            partial(_sum_values, extract_ngrams),
            _SUMS_SCHEMA,
        )

        train_tokens, vocab_size = self.vocabulary.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        get_token_log_counts = partial(
            project(self.vocabulary, "key", value="log10(count + 1)").join,
            on="key",
            how="semi",
        )
        token_sums = blocks.with_values(
            _hash_tokens,
            get_token_log_counts,
            partial(_sum_values, _hash_tokens),
            _SUMS_SCHEMA,
        )
        baseline_scores = project(
            token_sums,
            "doc_id",
            n_tokens="n_keys",
            n_known="n_found",
            train_tokens=f"{train_tokens}L",
            base_score=f"total - n_keys * log10({train_tokens + vocab_size + 1})",
        )
        ppm_scores = project(
            ppm_scores,
            "doc_id",
            score="total",
            bits_per_byte=f"-total * {math.log2(10)}D / n_keys",
        )
        return baseline_scores.join(ppm_scores, "doc_id")
