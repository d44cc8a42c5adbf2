import math
from collections import Counter, defaultdict

import pytest

from halfspace.llm import blocks, language_model, queries
from halfspace.llm.language_model import LanguageModel
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.rows import values

END_MARKER = b"\xff"
TRAINING_TEXTS = [
    *(random_text(n) for n in range(30)),
    random_text(1),
    "ABRACADABRA abra",
    None,
    "😀",
]


def split_words(text):
    return (text or "").encode().lower().split()


class ReferencePpm:
    """Reference byte-level prediction by partial matching (PPM) model with an explicit exclusion set."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, byte in self.events(text):
                for length in range(order + 1):
                    self.followers[context[order - length :]][byte] += 1

    def events(self, text):
        data = END_MARKER * self.order + b" ".join(split_words(text)) + END_MARKER
        return [
            (data[n - self.order : n], data[n]) for n in range(self.order, len(data))
        ]

    def probability(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                symbol: n
                for symbol, n in self.followers[context[start:]].items()
                if symbol not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in Counter(self.events(text)).items()
        )


@pytest.mark.parametrize("context", [b"abra", b"zzra", b"zzzz", END_MARKER * 4])
def test_reference_model_probabilities_sum_to_one(context):
    model = ReferencePpm(TRAINING_TEXTS, 4)
    assert sum(
        model.probability(context, byte) for byte in range(256)
    ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 4, 7])
def test_scores_match_reference_models(spark, order, monkeypatch):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 20_000)
    texts = [
        *TRAINING_TEXTS[:3],
        *EDGE_CASE_TEXTS,
        "Abrakadabra",
        random_text(99),
        random_text(98, 12_000),
    ]
    model = LanguageModel.train(
        documents(spark, [(None, text) for text in TRAINING_TEXTS]).repartition(3),
        order,
    )
    scored = sorted(
        model.score(
            documents(spark, [*enumerate(texts), (0, texts[0]), (1, ""), (None, "a")])
        ).collect()
    )
    assert [row.doc_id for row in scored] == list(range(len(texts)))

    reference = ReferencePpm(TRAINING_TEXTS, order)
    assert [row.score for row in scored] == pytest.approx(
        [reference.score(text) for text in texts], rel=1e-10
    )
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split_words(text), END_MARKER]
    )
    for row, text in zip(scored, texts, strict=True):
        freqs = [counts[token] for token in [*split_words(text), END_MARKER]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
        )
        expected = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in freqs
        )
        assert row.base_score == pytest.approx(expected, rel=1e-10)


def test_relayed_and_direct_lookups_produce_same_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 2000)
    docs = documents(spark, list(enumerate([*TRAINING_TEXTS, *EDGE_CASE_TEXTS])))
    model = LanguageModel.train(docs.filter("doc_id < 20"))
    direct_scores = sorted(model.score(docs).collect())
    monkeypatch.setattr(blocks, "MAX_DIRECT_BLOCKS", 1)
    assert sorted(model.score(docs).collect()) == direct_scores


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    model = LanguageModel.train(documents(spark, []))
    (row,) = model.score(documents(spark, [(1, "ab c")])).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0)
    assert row.bits_per_byte == pytest.approx(8)
    assert model.score(documents(spark, [])).collect() == []


def test_held_out_documents_compress_well(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir / "sf0.01")
    bits_per_byte = dict(
        values(
            scores.groupBy("held_out").avg("bits_per_byte"),
            "held_out",
            "`avg(bits_per_byte)`",
        )
    )
    assert bits_per_byte[False] < bits_per_byte[True] < 3
