"""Turn raw documents into packed training sequences: quality filtering, near-deduplication, source mixing and packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its output is written
as Parquet to the shared scratch directory and read back by the next stage, so executor loss recomputes at most one stage.

All stages read untruncated texts, treat null text as empty and return empty output for empty input. The first three only
filter ``docs`` and preserve any extra columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from halfspace.frames import with_column_exprs
from halfspace.llm import queries
from halfspace.llm.jaccard import drop_near_duplicates
from halfspace.llm.packing import pack_documents
from halfspace.llm.quality import train_quality_model
from halfspace.llm.texts import filter_by_ids, deduplicate_documents
from halfspace.llm.tokenizer import tokenizer_file
from halfspace.sources.scratch import new_scratch_path

# Fraction of the cleaned corpus's tokens to keep in the mixture.
MIXTURE_SHARE = 0.8


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their ``labels``. Keep all rows if there are no labels.

    Duplicate rows and rows with a null id are scored on their text like any other row.
    """
    model = train_quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(spark) >= queries.QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Texts with no words are all kept, and rows with a null id are dropped. For duplicate ids, the text that sorts last is used.
    """
    return drop_near_duplicates(docs)


def keep_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by the mixing recipe. A document that crosses a token budget is not truncated.

    A null language or source forms its own group, and rows with a null id are dropped. For duplicate ids, only the row
    whose text sorts last is counted towards the budget and kept; ties are broken by a hash of all columns.
    """
    deduplicated_docs = deduplicate_documents(docs)
    mixture = queries.mix_by_recipe(deduplicated_docs, MIXTURE_SHARE, max_epochs=1)
    return filter_by_ids(deduplicated_docs, mixture.selection.select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null ids, into 2048-token sequences and return the segments with checksums."""
    segments = pack_documents(
        docs, tokenizer_file(queries.TOKENIZER), queries.PACKING_END_ID
    )
    return with_column_exprs(segments, ids_crc32="crc32(ids)")


PIPELINE_STAGES = [
    ("quality_classifier", keep_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("source_mixing", keep_mixture),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output, read back from Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
