import pytest

import corpus_pipeline
from halfspace.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.rows import make_df, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, input_dir, output_dir):
    results = [docs]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, results[-1], input_dir).write.parquet(f"{output_dir}/{name}")
        results.append(spark.read.parquet(f"{output_dir}/{name}"))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_transforms_previous_stage_output(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.01"
    docs, labels = (
        queries.read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    clean, deduped, mixed, packed = run_stages(spark, docs, input_dir, tmp_path)
    good_ids, bad_ids = (
        set(values(labels.filter(f"quality = {quality}"), "doc_id"))
        for quality in (1, 0)
    )
    clean_ids, deduped_ids, mixed_ids, packed_ids = (
        set(values(df, "doc_id")) for df in (clean, deduped, mixed, packed)
    )
    assert good_ids <= clean_ids and not bad_ids & clean_ids
    assert packed_ids == mixed_ids < deduped_ids < clean_ids
    assert len(set(values(deduped, "text"))) == deduped.count()
    share_error = (
        f"abs(avg(int(source = 'src0')) - {queries.MIXING_TREE[0].weights['crawl']})"
    )
    assert values(mixed, share_error) < values(deduped, share_error)


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, random_text(0, 20_000), random_text(1), random_text(1)]],
    ids=["no rows", "odd rows"],
)
def test_all_stages_handle_edge_case_rows(spark, tmp_path, texts):
    rows = [
        (doc_id, text, None, None, None)
        for n, text in enumerate(texts)
        for doc_id in (n, n, None)
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    clean, deduped, mixed, packed = run_stages(spark, docs, tmp_path, tmp_path)
    assert clean.count() == len(rows)
    assert values(deduped, "doc_id") == list(range(len(texts) - 1))
    assert values(packed.filter("start = 0"), "doc_id") == values(mixed, "doc_id")
    raw_mixed_ids = values(
        corpus_pipeline.keep_mixture(spark, docs, tmp_path), "doc_id"
    )
    assert None not in raw_mixed_ids and len(set(raw_mixed_ids)) == len(raw_mixed_ids)


def test_mixing_budgets_use_retained_row_for_duplicate_ids(spark, tmp_path):
    retained_rows = [(n, "z", "en", f"src{n % 2}", 1) for n in range(40)]
    longer_rows = [(n, "a " * 50, "en", f"src{1 - n % 2}", 100) for n in range(40)]
    mixed = corpus_pipeline.keep_mixture(
        spark, make_df(spark, DOCUMENTS_SCHEMA, retained_rows + longer_rows), tmp_path
    )
    # The budget (64 of 80 tokens) is split 2:3 into 26 and 38 tokens, at two tokens per document.
    assert (
        values(mixed, "source", "text") == [("src0", "z")] * 13 + [("src1", "z")] * 19
    )
