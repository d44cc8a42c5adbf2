"""Synthetic test documents and embeddings, plus helpers for inspecting results."""

import os
import random

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.rows import make_df

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tar", "vé", "on", "ber", "is"]
WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "İstanbul\u00a0ÉTÉ 😀\x00 a\u2003b",
    "it's <|endoftext|>  done.\n\n Next",
]

# Column names that could collide with the operators' internal columns.
_CONFLICTING_COLUMNS = [
    "block",
    "group",
    "key",
    "size",
    "score",
    "row",
    "start",
    "rank",
    "host",
    "position",
    "level_0",
    "a.b",
]


def random_text(seed: int, num_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in _CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def embeddings(
    spark: SparkSession, rows: list[tuple[int | None, list | None]]
) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )


def random_vectors(count: int, dimension: int) -> np.ndarray:
    return (
        np.random.default_rng(count).normal(size=(count, dimension)).astype(np.float32)
    )


def token_ids(text: str | None, eos_id: int) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, eos_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def run_sql(sql: str, dataset_dir: os.PathLike) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{dataset_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "InPandas", "InArrow"))
