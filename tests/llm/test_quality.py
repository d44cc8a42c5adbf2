import numpy as np
import pyarrow as pa
import pytest

from halfspace.llm import queries
from halfspace.llm.quality import Features, train_quality_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.rows import make_df, values

SMALL_MODEL_PARAMS = {"features": Features(buckets=4096), "min_steps": 600, "epochs": 2}


def make_corrupted_text(seed, num_words=60):
    """Generate synthetic, deliberately corrupted text."""
    return random_text(seed, num_words).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def test_scoring_and_training_use_same_features():
    features = Features(buckets=64)
    texts = pa.array(
        [text or "" for text in [*EDGE_CASE_TEXTS, random_text(1), "a a b"]]
    )
    vectors = np.random.default_rng(0).normal(size=(64, 2))
    buckets, counts, offsets = features.bags(texts)
    bags = zip(
        np.split(buckets, offsets[1:-1]), np.split(counts, offsets[1:-1]), strict=True
    )
    expected = [
        np.average(vectors[bucket_ids], axis=0, weights=weights)
        for bucket_ids, weights in bags
    ]
    np.testing.assert_allclose(features.means(texts, vectors), expected)
    # One end marker, plus the features of " éa ": one word, one word pair, three 2-grams, two 3-grams and a 4-gram.
    assert features.bags(pa.array(["éa"]))[1].sum() == 9


def test_model_is_independent_of_partitioning_and_scores_edge_cases(spark):
    rows = [(n, random_text(n) if n % 2 else make_corrupted_text(n)) for n in range(60)]
    docs_df = documents(
        spark, [*rows, *rows[:5], (None, "x"), *enumerate(EDGE_CASE_TEXTS, 100)]
    )
    labels_df = make_labels_df(
        spark,
        [
            *((n, n % 2) for n in range(60)),
            (0, 1),
            (None, 1),
            (100, 0),
            (101, None),
            (102, 7),
        ],
    )
    model = train_quality_model(
        docs_df, labels_df, max_examples=40, **SMALL_MODEL_PARAMS
    )
    retrained_model = train_quality_model(
        docs_df.repartition(5),
        labels_df.repartition(3),
        max_examples=40,
        **SMALL_MODEL_PARAMS,
    )
    assert np.array_equal(model.logits, retrained_model.logits)

    unseen_texts = [
        random_text(70),
        make_corrupted_text(70),
        random_text(71) + " " + make_corrupted_text(71, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = documents(spark, list(enumerate(unseen_texts))).withColumn(
        "score", model.score(spark)
    )
    clean_score, corrupted_score, mostly_corrupted_score, *edge_case_scores = (
        score for _, score in values(scored_df, "doc_id", "score")
    )
    assert clean_score > 0.9 and corrupted_score < 0.1 and mostly_corrupted_score < 0.1
    assert edge_case_scores[0] == edge_case_scores[1] == edge_case_scores[2] and all(
        0 <= score <= 1 for score in edge_case_scores
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no labels"])
def test_scores_default_to_half_without_training_examples(spark, rows):
    docs_df = documents(spark, rows)
    model = train_quality_model(
        docs_df, make_labels_df(spark, [(9, 1)]), **SMALL_MODEL_PARAMS
    )
    assert values(docs_df.withColumn("score", model.score(spark)), "score") == [
        0.5
    ] * len(rows)


def test_classifies_held_out_documents(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    scored_df = queries.quality_scores(spark, dataset_dir).join(
        queries.read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        values(
            scored_df.filter("held_out").groupBy("quality").avg("predicted"),
            "quality",
            "`avg(predicted)`",
        )
    )
    assert positive_rate_by_label[1] > 0.995 and positive_rate_by_label[0] < 0.03
