import pytest

from halfspace.llm import mixing
from halfspace.llm.mixing import Level, mix_sources
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.rows import make_df, values

MIXTURE_LEVELS = [
    Level("domain", {"web": 3, "junk": 0}),
    Level("lang"),
    Level("source"),
]


def make_corpus_df(spark, doc_counts, extra_rows=()):
    """Build a corpus of ten-token documents. ``doc_counts`` maps (domain, lang, source) to a document count."""
    paths = [path for path, count in doc_counts.items() for _ in range(count)]
    rows = [*((n, *path, 10) for n, path in enumerate(paths)), *extra_rows]
    schema = "doc_id long, domain string, lang string, source string, n_tokens long"
    return with_conflicting_columns(make_df(spark, schema, rows))


def tokens_taken_by_source(mixture):
    return dict(
        values(
            mixture.selection.groupBy("source").sum("tokens_taken"),
            "source",
            "`sum(tokens_taken)`",
        )
    )


@pytest.mark.parametrize(
    ("documents", "expected"),
    [
        pytest.param([99, 99, 99, 99], [150, 150, 300, 200], id="no shortage"),
        pytest.param([5, 99, 99, 99], [50, 250, 300, 200], id="a sibling steps in"),
        pytest.param(
            [5, 10, 99, 99], [50, 100, 450, 200], id="the other language steps in"
        ),
        pytest.param(
            [5, 10, 20, 99], [50, 100, 200, 450], id="the other domain steps in"
        ),
        pytest.param([5, 10, 20, 30], [50, 100, 200, 300], id="all run short"),
    ],
)
def test_redistributes_unfilled_budget_to_nearest_branches(spark, documents, expected):
    paths = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", "de", "c"),
        ("books", "en", "d"),
    ]
    docs = make_corpus_df(
        spark, {**dict(zip(paths, documents, strict=True)), ("junk", "en", "e"): 50}
    )
    mixture = mix_sources(docs, MIXTURE_LEVELS, total_tokens=800)
    assert values(mixture.budgets, "source", "budget") == list(
        zip("abcde", [*expected, 0], strict=True)
    )
    assert tokens_taken_by_source(mixture) == dict(zip("abcd", expected, strict=True))


@pytest.mark.usefixtures("many_partitions")
def test_upsampling_takes_full_epochs_then_partial_epoch(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_STRETCH_DOCUMENTS", 7)
    docs = make_corpus_df(spark, {("web", "en", "a"): 100})
    selection = mix_sources(
        docs, MIXTURE_LEVELS[2:], total_tokens=2373, max_epochs=3, seed=5
    ).selection
    order = [doc_id for _, doc_id in values(docs, "xxhash64(5L, 2L, doc_id)", "doc_id")]
    full_epochs = [(epoch, doc_id, 10) for epoch in (0, 1) for doc_id in order]
    expected = [
        *full_epochs,
        *((2, doc_id, 10) for doc_id in order[:37]),
        (2, order[37], 3),
    ]
    assert values(selection, "epoch", "doc_id", "tokens_taken") == sorted(expected)
    repartitioned = mix_sources(
        docs.repartition(5), MIXTURE_LEVELS[2:], total_tokens=2373, max_epochs=3, seed=5
    ).selection
    assert_same_rows(repartitioned, selection)


def test_handles_edge_case_rows_and_allocates_exact_budget(spark):
    invalid_rows = [
        (None, "web", "en", "x", 10),
        (900, "web", "en", "x", None),
        (901, "web", "en", "x", 0),
    ]
    duplicate_rows = [(902, None, None, "long", 10**12)] * 2 + [
        (902, "web", "en", "x", 1)
    ]
    docs = make_corpus_df(
        spark,
        {(None, None, None): 20, (None, None, "a"): 20},
        invalid_rows + duplicate_rows,
    )
    mixture = mix_sources(docs, MIXTURE_LEVELS, total_tokens=100)
    assert values(mixture.budgets, "source", "documents") == [
        ("a", 20),
        ("long", 1),
        (None, 20),
    ]
    assert sorted(tokens_taken_by_source(mixture).values()) == [33, 33, 34]


def test_empty_input_returns_empty_tables(spark):
    assert [
        table.collect()
        for table in mix_sources(make_corpus_df(spark, {}), MIXTURE_LEVELS)
    ] == [[], []]


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Level("lang", {"en": -1})
