"""Language-independent document statistics for text quality filtering."""

import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.batches import annotate_text
from shoplake.llm.characters import CharClass, classify_characters

_SHORT_WORD_LENGTH = 3
_SENTENCE_ENDS = (".", "!", "?", '"', "。")


def add_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace the ``statistics`` column with the values from ``compute_text_statistics``.

    Null text is treated as empty.
    """

    def compute_batch_statistics(texts: pa.Array) -> list[tuple]:
        return [
            (list(compute_text_statistics(text).values()),)
            for text in texts.to_pylist()
        ]

    return annotate_text(
        docs, text_column, compute_batch_statistics, "statistics array<double>"
    )


def compute_text_statistics(text: str) -> dict[str, float]:
    """Compute length, composition and repetition metrics. Ratios with a zero denominator are 0."""
    words, encoded = text.split(), text.encode()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    char_ratios = np.bincount(
        classify_characters(text)[1], minlength=len(CharClass)
    ) / max(len(text), 1)
    return {
        "log_words": math.log1p(len(words)),
        "log_word_length": math.log1p(_safe_ratio(word_lengths.sum(), len(words))),
        "log_line_words": math.log1p(_safe_ratio(len(words), len(lines))),
        "short_words": _safe_ratio(
            np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH), len(words)
        ),
        "upper_case": char_ratios[CharClass.UPPER],
        "digits": char_ratios[CharClass.DIGIT],
        "punctuation": char_ratios[CharClass.PUNCTUATION],
        "symbols": char_ratios[CharClass.SYMBOL],
        "distinct_words": _safe_ratio(len(word_counts), len(words)),
        "top_word": _safe_ratio(max(word_counts.values(), default=0), len(words)),
        "distinct_pairs": _safe_ratio(len(set(pairwise(words))), len(words) - 1),
        "distinct_lines": _safe_ratio(len(set(lines)), len(lines)),
        "ended_lines": _safe_ratio(
            sum(line.endswith(_SENTENCE_ENDS) for line in lines), len(lines)
        ),
        "compressed": min(
            _safe_ratio(len(zlib.compress(encoded, 1)), len(encoded)), 1.0
        ),
    }


def _safe_ratio(numerator: float, denominator: int) -> float:
    return numerator / denominator if denominator > 0 else 0.0
