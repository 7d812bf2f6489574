"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages but the last preserve the input columns. Null ids, duplicate rows and extra columns
are handled as documented by each operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from shoplake.llm.decontamination import flag_leaks
from shoplake.llm.language import train_language_model
from shoplake.llm.packing import pack_documents
from shoplake.llm.queries import (
    read_corpus_table,
    get_default_tokenizer_path,
    is_held_out,
    train_default_scanner,
)
from shoplake.llm.simhash import drop_near_duplicates
from shoplake.sources.files import release_temporary_folder
from shoplake.sources.scratch import materialize, create_scratch_folder, step_space

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a low language ID score.

    The model is trained on the ``lang`` column. Without labels, only the first two filters apply.
    """
    model = train_language_model(docs.filter(~is_held_out()))
    if not model.families:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = model.identify(_wrap_rows_with_text(docs))
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the benchmark table in ``sf_dir``."""
    flagged_df = flag_leaks(
        _wrap_rows_with_text(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from each document and recompute ``n_chars``."""
    redacted_df = train_default_scanner(docs).redact(docs, path_column="source")
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, packed sequence and offset."""
    return pack_documents(docs, get_default_tokenizer_path()).placed()


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet.

    Once a stage is written, its intermediate tables and the previous stage's output are released
    so that copies of the corpus do not accumulate in scratch space.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in PIPELINE_STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with step_space(spark):
            docs = materialize(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            release_temporary_folder(spark, previous_dir)
        previous_dir = stage_dir
    return docs


def _wrap_rows_with_text(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct next to ``text`` to avoid collisions with operator output columns."""
    return docs.select(struct("*").alias("document"), "text")
