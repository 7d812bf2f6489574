"""Synthetic texts and DataFrames for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoplake.operators.frames import create_literal_df

# Syllables of synthetic languages. Related languages (en/de and fr/es) share many syllables.
SYLLABLES = {
    "en": "th an er ing st ou nd wh ly ed".split(),
    "de": "th an er ing st sch ung ei ü tz".split(),
    "fr": "la que men ci ra eau oi é eux ç".split(),
    "es": "la que men ci ra ón ñ ado ll os".split(),
}

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score lang_pred leaks contaminated fingerprint digest row lot bucket shard slot count piece "
    "length start statistics label fold node vector component c f i gap found document example end"
).split()


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns with conflicting or dotted names, skipping any that already exist."""
    names = [
        name for name in (*CONFLICTING_COLUMNS, "odd.name") if name not in df.columns
    ]
    return df.select("*", *(lit("mine").alias(name) for name in names))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, a null ID, and a duplicate."""
    duplicate_row = (9004, generate_text(9004))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, generate_text(9003, 70_000)),
        duplicate_row,
        duplicate_row,
        (None, generate_text(9005)),
    ]
