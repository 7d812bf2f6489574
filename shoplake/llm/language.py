"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) on hashed character n-grams. Each family has
a one-vs-rest classifier. Each pair of languages within a family has a one-vs-one classifier, which
can specialise in the features that distinguish that pair.
"""

import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    inline,
    xxhash64,
)

from shoplake.llm.batches import annotate_text
from shoplake.llm.characters import (
    HASH_MULTIPLIER,
    CharClass,
    classify_characters,
    normalize_text,
)
from shoplake.llm.svm import SparseVector, train_svms
from shoplake.operators.frames import create_literal_df

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily confused. Any other code forms its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}

_BUCKET_BITS = 15
_MAX_NGRAM_SIZE = 4
_EXCERPT_WORDS = 12
# Oversample by this factor and margin before truncating, to allow for sampling variance.
_DRAW_FACTOR, _DRAW_MARGIN = 1.25, 50
# Limits the size of the broadcast model, which takes 128 KB per classifier.
_MAX_CLASSIFIERS = 2_000


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with the family and pairwise classifier weights."""

    families: Sequence[Sequence[str]]
    family_weights: np.ndarray
    pair_weights: Sequence[np.ndarray]

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``lang_pred`` column and its confidence ``score``.

        Predictions use the full text and no other columns. Null text and text without letters get
        ``und`` with score 0, as does every row if the model is empty. Ties are broken
        alphabetically. Rows are scored independently, so duplicates get the same prediction.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> list[tuple[str, float]]:
            return [broadcast_model.value.predict(text) for text in texts.to_pylist()]

        return annotate_text(
            docs, text_column, predict_batch, "lang_pred string, score double"
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and the probability that both stages are correct."""
        indices, values = build_ngram_vector(text)
        if not len(indices) or not self.families:
            return UNDETERMINED, 0.0
        family_margins = values @ self.family_weights.take(indices, axis=0)
        family_index = family_margins.argmax()
        best_family_margin = (
            family_margins[family_index] if len(self.families) > 1 else np.inf
        )

        languages = self.families[family_index]
        margin_matrix = np.diag(np.full(len(languages), np.inf))
        pair_margins = values @ self.pair_weights[family_index].take(indices, axis=0)
        for (i, j), margin in zip(combinations(range(len(languages)), 2), pair_margins):
            margin_matrix[i, j], margin_matrix[j, i] = margin, -margin
        # Pick the language with the most one-vs-one votes; break ties by highest minimum margin.
        min_margins = margin_matrix.min(axis=1)
        best_index = np.lexsort((-min_margins, -(margin_matrix > 0).sum(axis=1)))[0]
        neg_log_prob = np.logaddexp(0, -best_family_margin) + np.logaddexp(
            0, -min_margins[best_index]
        )
        return languages[best_index], float(np.exp(-neg_log_prob))


def train_language_model(
    labelled_df: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_per_language: int = 1_000,
    cost: float = 1.0,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Train on at most ``sample_per_language`` distinct texts per language, sampled by hash.

    Each text is used both in full and as a short excerpt, so the model also handles short inputs.
    Rows with a null language or no letters are ignored. If no rows remain, the model is empty.
    """
    df = labelled_df.select(lang_column, text_column).toDF("lang", "text")
    df = df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    df = df.withColumn("lot", xxhash64("text") / 2.0**64 + 0.5)
    text_counts = dict(
        df.groupBy("lang").agg(approx_count_distinct("lot")).take(_MAX_CLASSIFIERS + 1)
    )
    languages = sorted(text_counts)
    family_by_language = {
        code: family for family, codes in families.items() for code in codes
    }
    languages_by_family: dict[str, list[str]] = {}
    for code in languages:
        languages_by_family.setdefault(family_by_language.get(code, code), []).append(
            code
        )
    groups = list(languages_by_family.values())

    class_splits = [
        (group, [code for code in languages if code not in group]) for group in groups
    ]
    pair_offsets = []
    for group in groups:
        pair_offsets.append(len(class_splits))
        class_splits += [
            ([positive], [negative]) for positive, negative in combinations(group, 2)
        ]
    if len(class_splits) > _MAX_CLASSIFIERS:
        raise ValueError(
            f"These languages need over {_MAX_CLASSIFIERS} machines; merge rare labels."
        )

    labels_df = create_literal_df(
        df.sparkSession,
        _assign_training_labels(class_splits, sample_per_language),
        "machine int, sign int, lang string, quota int",
    )
    examples_df = _sample_training_examples(df, text_counts, sample_per_language).join(
        broadcast(labels_df), "lang"
    )
    weights = train_svms(
        examples_df.filter("rank <= quota"), len(class_splits), 2**_BUCKET_BITS, cost
    )
    family_weights, *pair_weights = (
        part.copy() for part in np.split(weights, pair_offsets, axis=1)
    )
    return LanguageModel(groups, family_weights, pair_weights)


def build_ngram_vector(text: str) -> SparseVector:
    """Return a unit vector of the square roots of hashed 1- to 4-gram counts.

    The vector is empty if the text contains no letters.
    """
    if not any(map(str.isalpha, text)):
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.float32)
    codes, char_classes = classify_characters(f" {normalize_text(text)} ")
    in_word = char_classes <= CharClass.MARK.value
    keep_mask = np.concatenate([[True], in_word[1:] | in_word[:-1]])
    codes = (codes * in_word)[keep_mask].astype(np.uint64) + np.uint64(1)

    ngram_hashes = np.zeros(len(codes) + 1, dtype=np.uint64)
    buckets = []
    for offset in range(_MAX_NGRAM_SIZE):
        ngram_hashes = (ngram_hashes[:-1] + codes[offset:]) * HASH_MULTIPLIER
        buckets.append(ngram_hashes >> np.uint64(64 - _BUCKET_BITS))
    indices, counts = np.unique(
        np.concatenate(buckets).astype(np.int32), return_counts=True
    )
    return indices, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _assign_training_labels(
    class_splits: Sequence[tuple[list[str], list[str]]], sample_size: int
) -> Iterator[tuple]:
    """Yield ``(classifier_id, label, language, quota)`` for each classifier's languages.

    The sample size is divided evenly among the languages in each positive or negative class.
    """
    for classifier_id, class_split in enumerate(class_splits):
        for label, languages in zip((1, -1), class_split, strict=True):
            for code in languages:
                yield classifier_id, label, code, max(sample_size // len(languages), 1)


def _sample_training_examples(
    df: DataFrame, text_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample each language's texts by lowest hash (``lot``) and vectorise them and their excerpts.

    The result has columns lang, rank, lot, indices and values. Each language's text count sets a
    hash cutoff that filters rows during the scan, so only a few need to be ranked.
    """
    oversample_size = _DRAW_FACTOR * sample_size + _DRAW_MARGIN
    fractions = [(lang, oversample_size / count) for lang, count in text_counts.items()]
    cutoffs_df = create_literal_df(
        df.sparkSession, fractions, "lang string, cutoff double"
    )
    sampled_df = (
        df.join(broadcast(cutoffs_df), "lang")
        .filter("lot <= cutoff")
        .distinct()
        .selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY lot) AS rank")
        .filter(col("rank") <= sample_size)
    )

    def vectorize_batch(texts: pa.Array) -> list[tuple]:
        return [
            ([build_ngram_vector(text), build_ngram_vector(_extract_excerpt(text))],)
            for text in texts.to_pylist()
        ]

    schema = "vectors array<struct<indices: array<int>, values: array<float>>>"
    features_df = annotate_text(sampled_df, "text", vectorize_batch, schema)
    return features_df.select("lang", "rank", "lot", inline("vectors"))


def _extract_excerpt(text: str) -> str:
    words = text.split()
    length, start = divmod(zlib.crc32(text.encode()), len(words))
    return " ".join(words[start : start + 1 + length % _EXCERPT_WORDS])
