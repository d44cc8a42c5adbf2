"""A quality classifier using supervised subword embeddings, based on Joulin et al., "Bag of Tricks" (2016).

Word unigrams, word bigrams and character n-grams are hashed into buckets, each with a learned embedding. A text is
represented by the mean of its feature embeddings, and a softmax layer maps that to class probabilities. Case and
punctuation are preserved because they distinguish all-caps and noisy text from normal prose.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, lit, xxhash64

from halfspace.frames import aggregate, quoted, union_all
from halfspace.llm.arrays import (
    list_sums,
    mix64,
    lengths_to_offsets,
    pack,
    ranges,
    sum_by_key,
    slice_text_batches,
    unpack,
)
from halfspace.llm.texts import Words, select_id_and_text, sanitize_text
from halfspace.operators.ordering import first_per_group
from halfspace.sources.scratch import materialize

_PRIME = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class Features:
    """Hashes text features into ``buckets``. Bucket 0 doubles as the end-of-text feature, counted once per text."""

    buckets: int = 1 << 18
    gram_lengths: tuple[int, ...] = (2, 3, 4)

    def of_words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the character n-gram buckets of each space-padded word, along with per-word offsets."""
        padded = " " + "  ".join(vocabulary.to_numpy(zero_copy_only=False)) + " "
        lengths = pc.utf8_length(vocabulary).to_numpy() + 2
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)[
            : lengths.sum()
        ].astype(np.uint64)
        chars_remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(
            len(code_points)
        )
        rolling_hash = np.zeros_like(code_points)
        grams = []
        for length in range(1, max(self.gram_lengths) + 1):
            rolling_hash = rolling_hash * _PRIME + np.roll(code_points, 1 - length)
            if length in self.gram_lengths:
                grams.append(self._bucket(rolling_hash))
        fits_in_word = chars_remaining[:, None] >= sorted(self.gram_lengths)
        counts = np.maximum(0, lengths[:, None] + 1 - self.gram_lengths).sum(axis=1)
        return np.stack(grams, axis=1)[fits_in_word], lengths_to_offsets(counts)

    def of_places(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets of the unigram and the bigram ending at each word position.

        All bigrams of a repeated word share one feature, so the model learns repetition regardless of the word.
        """
        hashes = words.hashes()
        previous = np.roll(hashes, 1)
        previous[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
        return self._bucket(hashes), self._bucket(
            np.where(previous == hashes, _PRIME, previous * _PRIME + hashes)
        )

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of features as distinct buckets, their counts and per-text offsets."""
        words = Words.of(texts)
        grams, gram_offsets = self.of_words(words.vocabulary)
        gram_counts = np.diff(gram_offsets)[words.numbers]
        unigrams, bigrams = self.of_places(words)
        bags = []
        for start, end in pairwise(words.offsets):
            text_grams = grams[
                ranges(gram_offsets[words.numbers[start:end]], gram_counts[start:end])
            ]
            text_buckets = np.concatenate(
                [[0], unigrams[start:end], bigrams[start:end], text_grams],
                dtype=np.int32,
            )
            bags.append(sum_by_key(text_buckets))
        buckets, counts = map(np.concatenate, zip(*bags, strict=True))
        return buckets, counts, lengths_to_offsets([len(bag) for bag, _ in bags])

    def means(self, texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
        """Mean-pool ``vectors`` over each text's features. Character n-grams are summed once per distinct word."""
        words = Words.of(texts)
        grams, gram_offsets = self.of_words(words.vocabulary)
        unigrams, bigrams = self.of_places(words)
        position_sums = list_sums(vectors.take(grams, axis=0), gram_offsets).take(
            words.numbers, axis=0
        )
        position_sums += vectors.take(unigrams, axis=0) + vectors.take(bigrams, axis=0)
        counts = (
            list_sums((np.diff(gram_offsets) + 2)[words.numbers], words.offsets) + 1
        )
        return (list_sums(position_sums, words.offsets) + vectors[0]) / counts[:, None]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (mix64(hashes) >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        ).astype(np.int32)


class Weights(NamedTuple):
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sgd_step(
    weights: Weights, buckets: np.ndarray, term_freqs: np.ndarray, label: int, lr: float
) -> None:
    """Apply an in-place SGD step for one example, scaling the embedding update to be independent of text length."""
    embeddings, output, bias = weights
    vectors = embeddings.take(buckets, axis=0)
    hidden = term_freqs @ vectors
    error = _softmax(hidden @ output + bias)
    error[label] -= 1
    embeddings[buckets] = vectors - np.outer(
        term_freqs * (lr / (term_freqs @ term_freqs)), output @ error
    )
    output -= lr * np.outer(hidden, error)
    bias -= lr * error


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. The output layer is linear, so it is precomputed as two ``logits`` per bucket."""

    features: Features
    logits: np.ndarray

    def score(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return the probability of label 1 for each row's full text. Null text is scored as an empty string."""
        features = self.features
        logits_bc = spark.sparkContext.broadcast(self.logits)

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches([pa.record_batch({"text": texts})])
            vectors = logits_bc.value.astype(np.float64)
            scores = [
                _softmax(features.means(batch["text"], vectors))[:, 1]
                for batch in batches
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return quality(sanitize_text(text_column))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, features: Features, limit: int, seed: int
) -> DataFrame:
    """Featurize a seeded sample of the labelled documents, returning a single partition in seeded random order."""
    sample_key = xxhash64(lit(seed), "doc_id")
    valid_labels = aggregate(
        labels.filter("label IN (0, 1)"), ["doc_id"], label="min(label)"
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(limit)
    )
    texts = first_per_group(
        docs.join(broadcast(sampled_labels), "doc_id"), ["doc_id"], [desc("text")]
    )

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            buckets, counts, offsets = features.bags(batch["text"])
            with_buckets = batch.select(["doc_id", "label"]).append_column(
                "buckets", pack(buckets, offsets)
            )
            yield with_buckets.append_column(
                "counts", pack(counts.astype(np.float32), offsets)
            )

    examples = texts.mapInArrow(
        featurize, "doc_id long, label int, buckets binary, counts binary"
    )
    return materialize(examples.repartition(1).sortWithinPartitions(sample_key))


def _fit(
    shape: tuple[int, int],
    rates: np.ndarray,
    repeats: int,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train with streaming SGD, making ``repeats`` passes over each batch. The task returns only the logits."""
    output = (
        np.random.default_rng(seed)
        .normal(0, shape[1] ** -0.5, (shape[1], 2))
        .astype(np.float32)
    )
    weights = Weights(np.zeros(shape, np.float32), output, np.zeros(2, np.float32))
    lr_schedule = iter(rates)
    for batch in batches:
        (buckets, offsets), (counts, _) = unpack(batch["buckets"], np.int32), unpack(
            batch["counts"], np.float32
        )
        for (start, end), label in repeats * list(
            zip(pairwise(offsets), batch["label"].to_pylist(), strict=True)
        ):
            _sgd_step(
                weights,
                buckets[start:end],
                counts[start:end] / counts[start:end].sum(),
                label,
                next(lr_schedule),
            )
    yield pa.record_batch(
        {"logits": [(weights.embeddings @ weights.output + weights.bias).tobytes()]}
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 8192,
    features: Features | None = None,
    dimensions: int = 8,
    epochs: int = 3,
    min_steps: int = 12_000,
    learning_rate: float = 0.15,
    seed: int = 0,
) -> QualityModel:
    """Train a binary classifier by stochastic gradient descent, using each document's full text as the only input.

    The model is fitted on a seeded sample of at most ``max_examples`` labelled documents, for ``epochs`` passes, or
    more if needed to reach ``min_steps`` steps. The result is independent of input partitioning.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids keep the minimum label and the maximum text. Null
    text is treated as empty, and other columns are ignored. With no training examples, every score is 0.5.
    """
    features = features or Features()
    labels = labels.select(
        col(quoted(id_column)).cast("long").alias("doc_id"),
        col(quoted(label_column)).cast("int").alias("label"),
    )
    examples = _sample_training_examples(
        select_id_and_text(docs, id_column, text_column),
        labels,
        features,
        max_examples,
        seed,
    )
    num_examples = examples.count()
    if not num_examples:
        return QualityModel(features, np.zeros((features.buckets, 2), np.float32))
    repeats = math.ceil(min_steps / (epochs * num_examples))
    lr_schedule = np.linspace(
        learning_rate,
        0,
        epochs * repeats * num_examples,
        endpoint=False,
        dtype=np.float32,
    )
    fit = partial(_fit, (features.buckets, dimensions), lr_schedule, repeats, seed)
    (fitted,) = (
        union_all([examples] * epochs)
        .coalesce(1)
        .mapInArrow(fit, "logits binary")
        .collect()
    )
    return QualityModel(
        features, np.frombuffer(fitted.logits, np.float32).reshape(-1, 2)
    )
