"""Queries that run each operator on a full corpus table with production settings.

``source`` is a directory with the Parquet tables documents, labels, benchmark, embeddings and pages.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from shoplake.llm.decontamination import flag_leaks
from shoplake.llm.embedding_dedup import group_embeddings
from shoplake.llm.html_text import extract_text
from shoplake.llm.language import train_language_model
from shoplake.llm.packing import pack_documents
from shoplake.llm.quality import train_quality_model
from shoplake.llm.secret_examples import generate_synthetic_findings
from shoplake.llm.secret_features import get_frequent_words
from shoplake.llm.secret_scan import SecretScanner, train_secret_scanner
from shoplake.llm.sharding import write_shuffled_shards
from shoplake.llm.simhash import find_near_duplicate_groups
from shoplake.llm.statistics import add_text_statistics
from shoplake.operators.joins import join_skewed
from shoplake.sources.scratch import materialize, create_scratch_folder

TOKENIZER_NAME = "word_bpe_49k.json"
MIN_QUALITY = 0.3


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{table_name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the tokenizer path in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation.

    The result is null for a null ID. Such documents get predictions but are excluded from training.
    """
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_default_scanner(docs: DataFrame) -> SecretScanner:
    """Train a secret scanner on synthetic findings, using a dictionary built from ``docs``."""
    dictionary = get_frequent_words(docs)
    return train_secret_scanner(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each candidate secret and its prediction, using the source column as the path."""
    docs = read_corpus_table(spark, source, "documents")
    return train_default_scanner(docs).scan(docs, path_column="source")


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's benchmark contamination flag and the items it matches."""
    docs, benchmark_df = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return flag_leaks(docs.select("doc_id", "text"), benchmark_df).drop("text")


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's links (cosine similarity >= 0.9), group and the audited recall."""
    groups = group_embeddings(read_corpus_table(spark, source, "embeddings"))
    return groups.rows.withColumn("audited_recall", lit(groups.recall).cast("double"))


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece with its token ID checksum and sequence assignment."""
    docs = read_corpus_table(spark, source, "documents")
    packing_result = pack_documents(
        docs, tokenizer_file or get_default_tokenizer_path()
    )
    return packing_result.placed(crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, source, "documents"))


def shard_manifest(
    spark: SparkSession, source: str, path: str | None = None
) -> DataFrame:
    """Write shuffled documents to 16 shards with equal row counts and return their manifest.

    grown_shard is always null because changing the shard count reshuffles all rows.
    """
    docs = read_corpus_table(spark, source, "documents")
    sharded_df = write_shuffled_shards(
        docs, path or f"{create_scratch_folder(spark, 'shards')}/documents"
    )
    return sharded_df.selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 1L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the visible text from each web page."""
    return extract_text(read_corpus_table(spark, source, "pages")).select(
        "page_id", "url", "text"
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the holdout set from training."""
    docs = read_corpus_table(spark, source, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return model.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the holdout set."""
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    stats_df = materialize(add_text_statistics(docs).drop("text"))
    labels_df = (
        read_corpus_table(spark, source, "labels")
        .filter(~is_held_out())
        .select("doc_id", "quality")
    )
    model = train_quality_model(join_skewed(stats_df, labels_df, "doc_id", "inner"))
    predicted_label = (col("score") >= MIN_QUALITY).cast("int")
    return model.score(stats_df).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )
