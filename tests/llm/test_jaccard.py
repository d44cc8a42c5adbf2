import random
import re
from itertools import combinations

import numpy as np
import pytest

from halfspace.llm import blocks, jaccard, queries, shingles
from halfspace.llm.components import connected_components
from halfspace.llm.jaccard import drop_near_duplicates, jaccard_join
from halfspace.llm.shingles import Similarity
from halfspace.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, WORDS, documents, random_text, run_sql
from tests.rows import make_df, values
from tests.stopping import losing_shuffle_files


def brute_force_clusters(texts, shingle_size=5, threshold_pct=80):
    def build_shingle_set(text):
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(tokens[n : n + shingle_size])
            for n in range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
        }

    sets = {doc_id: build_shingle_set(text) for doc_id, text in texts.items()}
    components, degrees = {doc_id: doc_id for doc_id in sets}, dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in sets
    )


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS[:3])
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Build near-duplicates around the threshold, a long similarity chain, exact duplicates and shared passages."""
    chain_words = random_text(1, 300).split()
    long_text = random_text(2, 20_000)
    corpus = [
        *(apply_random_edits(random_text(0, 120), n % 4, n) for n in range(90)),
        *(" ".join(chain_words[n : n + 60]) for n in range(0, 200, 5)),
        *(random_text(3, 80) + " " + random_text(100 + n, n) for n in range(30)),
        *(" ".join(random_text(4).split()[:length]) for length in (43, 44, 54)),
        *(
            long_text,
            apply_random_edits(long_text, 400, 0),
            apply_random_edits(long_text, 900, 1),
        ),
        *[random_text(5)] * 20,
        *("One two", "one\tTWO ", "one two one", "É", "é", "a a a a a a", "a a a a a"),
        *EDGE_CASE_TEXTS * 2,
    ]
    return dict(
        zip(random.Random(0).sample(range(-500, 500), len(corpus)), corpus, strict=True)
    )


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (2, 50), (1, 100)])
def test_clusters_and_link_counts_match_brute_force(spark, texts, words, percent):
    result = jaccard_join(
        documents(spark, list(texts.items())), Similarity(words, percent)
    )
    assert values(result, *result.columns) == brute_force_clusters(
        texts, words, percent
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("count_links", [True, False])
def test_clusters_spanning_tiles_and_blocks_match_brute_force(
    spark, texts, count_links, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 8)
    monkeypatch.setattr(shingles, "_BLOCK_BYTES", 50_000)
    result = jaccard_join(
        documents(spark, list(texts.items())), count_links=count_links
    )
    assert values(result, *result.columns) == [
        row[: len(result.columns)] for row in brute_force_clusters(texts)
    ]


def test_join_with_relayed_lookups_matches_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(shingles, "_BLOCK_BYTES", 50_000)
    monkeypatch.setattr(blocks, "MAX_DIRECT_BLOCKS", 1)
    result = jaccard_join(documents(spark, list(texts.items())))
    assert values(result, *result.columns) == brute_force_clusters(texts)


def test_dense_cluster_avoids_quadratic_tile_count(spark, monkeypatch):
    tile_counts = []
    original_tiles = jaccard._tiles
    cluster_size = 1200
    tile_size = 10

    def spy_on_tiles(*args):
        tile_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(jaccard, "TILE_SETS", tile_size)
    monkeypatch.setattr(jaccard, "_tiles", spy_on_tiles)
    words = random_text(0, 110).split()
    near_duplicates = [
        (n, " ".join([*words[: n % 110], f"edit{n}", *words[n % 110 + 1 :]]))
        for n in range(1, cluster_size)
    ]
    result = jaccard_join(documents(spark, [(0, " ".join(words)), *near_duplicates]))
    assert (
        values(result, "component_id", "n_links")
        == [(0, cluster_size - 1)] * cluster_size
    )
    assert tile_counts[0] <= 3 * cluster_size / tile_size


def test_extends_prefix_only_when_it_reduces_verification_cost():
    similarity = Similarity(max_matches=8)
    assert similarity.cheapest_prefix(100, np.full(100, 50.0)) == (28, 8)
    assert similarity.cheapest_prefix(100, np.array([2.0, *[1e6] * 79])) == (1, 1)


def test_family_key_uses_boilerplate_only_when_it_can_meet_threshold():
    hashes = np.arange(100, 0, -1)
    assert Similarity().family(100, hashes, np.repeat([2.0, 1e6], [30, 70])) == 71
    assert Similarity().family(100, hashes[::-1], np.repeat([2.0, 1e6], [10, 90])) == 11


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = [
        (3, random_text(1)),
        (2, random_text(1)),
        (2, random_text(1)),
        (2, ""),
        (None, random_text(2)),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert values(deduped, "doc_id", "text") == [
        (2, random_text(1)),
        (4, None),
        (5, None),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_corpus_without_shingles_has_no_links(spark, rows):
    result = jaccard_join(documents(spark, rows))
    assert values(result, *result.columns) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((1999, n) for n in range(1000, 1100)),
        (5000, 5000),
    ]
    actual = values(
        connected_components(make_df(spark, "a long, b long", edges)),
        "node",
        "component",
    )
    assert actual == [
        *((n, 0) for n in range(1, 200)),
        *((n, 1000) for n in (*range(1001, 1100), 1999)),
    ]


def test_query_matches_reference_sql_after_stage_retries(spark, data_dir):
    with losing_shuffle_files(spark):
        result = queries.near_duplicate_groups(spark, data_dir / "sf0.001").toArrow()
    assert_same_rows(result, run_sql(NEAR_DUPLICATE_GROUPS_SQL, data_dir / "sf0.001"))
