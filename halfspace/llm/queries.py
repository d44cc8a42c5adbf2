"""Predefined corpus jobs with production settings. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables ``documents``, ``labels``, ``pages`` and ``embeddings``, each as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from halfspace.frames import with_column_exprs, project
from halfspace.llm.exact_search import top_inner_products
from halfspace.llm.jaccard import jaccard_join
from halfspace.llm.language_model import LanguageModel
from halfspace.llm.mixing import Level, Mixture, mix_sources
from halfspace.llm.nearest_neighbours import build_index, search_index
from halfspace.llm.packing import pack_documents
from halfspace.llm.quality import train_quality_model
from halfspace.llm.token_store import TokenStore, read_documents, write_token_store
from halfspace.llm.tokenizer import count_tokens, tokenizer_file
from halfspace.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, learn_templates
from halfspace.sources.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
PACKING_END_ID = 1
STORE_END_ID = 2

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Keywords that label a URL as spam when no rule matches. Blocking a template takes a majority of its URLs, not one.
SPAM_WORDS = ("adult", "bets", "casino", "pills", "porn", "spam", "viagra")

# Mixing config: each source's domain (default "general") and the relative weights at each level of the tree.
SOURCE_DOMAINS = {
    "src0": "crawl",
    "src1": "curated",
    "src2": "curated",
    "src3": "curated",
    "src4": "curated",
}
MIXING_TREE = (
    Level("domain", {"crawl": 0.2, "curated": 0.3, "general": 0.5}),
    Level("lang", {"en": 0.5, "de": 0.2, "fr": 0.2}, default_weight=0.1),
    Level("source"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def _select_query_vectors(embeddings: DataFrame) -> DataFrame:
    """Select the embeddings whose id is a multiple of 50 as search queries."""
    return embeddings.filter("vec_id % 50 = 0")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top five neighbours by cosine for every 50th id, using small-world graphs."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(embeddings), _select_query_vectors(embeddings), k=5)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top five integer inner products against all embeddings for every 50th id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        _select_query_vectors(embeddings), embeddings, k=5, scale=256
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to templates learned from the rules and spam keywords."""
    pages = read_table(spark, data_dir, "pages")
    is_spam = col("url").rlike(rf"(?i)\b({'|'.join(SPAM_WORDS)})\b")
    return classify_urls(pages, learn_templates(pages, is_spam, URL_RULES), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality using a classifier trained with one of five folds held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select("doc_id", held_out, model.score(spark).alias("score"))
    return with_column_exprs(
        scored, predicted=f"CAST(score >= {QUALITY_THRESHOLD}D AS INT)"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read each back through the index and return its location and checksum."""
    documents = read_table(spark, data_dir, "documents")
    store_path = new_scratch_path(spark, "tokens")
    store = TokenStore.open(
        write_token_store(
            documents, store_path, tokenizer_file(TOKENIZER), STORE_END_ID
        ).folder
    )
    return project(
        read_documents(store, store.keys(spark)),
        "doc_id",
        "start",
        "n_tokens",
        ids_crc32="crc32(ids)",
    )


def mix_by_recipe(
    documents: DataFrame, corpus_share: float, max_epochs: int
) -> Mixture:
    """Count tokens per document and build a mixture using the ``MIXING_TREE`` weights."""
    token_counts = count_tokens(
        documents, tokenizer_file(TOKENIZER), ["doc_id", "lang", "source"]
    )
    domain_cases = (
        when(col("source") == source, domain)
        for source, domain in SOURCE_DOMAINS.items()
    )
    token_counts = token_counts.withColumn(
        "domain", coalesce(*domain_cases, lit("general"))
    )
    return mix_sources(
        token_counts, MIXING_TREE, corpus_share=corpus_share, max_epochs=max_epochs
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a corpus-sized mixture that uses each document at most twice, with one row per document and epoch."""
    return mix_by_recipe(
        read_table(spark, data_dir, "documents"), corpus_share=1.0, max_epochs=2
    ).selection


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return one row per piece with its location and checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(TOKENIZER),
        PACKING_END_ID,
        2048,
    )
    checksum = "crc32(ids) AS ids_crc32"
    return project(
        pieces,
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's log probability under models trained with one of seven folds held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    scores = LanguageModel.train(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out, *scores.columns[1:])
