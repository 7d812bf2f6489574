"""Vectorized text utilities: code points, character classification and word hashing."""

import sys
import unicodedata
from collections.abc import Sequence
from enum import IntEnum
from functools import cache

import numpy as np
import regex

from shoplake.llm.arrays import offsets

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CharClass(IntEnum):
    """Character classes, ordered for range checks: letters first, then other word characters."""

    UNSPACED = 0
    UPPER = 1
    LETTER = 2
    MARK = 3
    DIGIT = 4
    SPACE = 5
    PUNCTUATION = 6
    SYMBOL = 7


# Later patterns override earlier ones. UNSPACED covers scripts without spaces between words.
_CHAR_CLASS_PATTERNS = {
    CharClass.PUNCTUATION: r"[\p{Terminal_Punctuation}\p{Quotation_Mark}\p{Pd}()]+",
    CharClass.SPACE: r"\s+",
    CharClass.DIGIT: r"\p{N}+",
    CharClass.MARK: r"\p{M}+",
    CharClass.LETTER: r"\p{L}+",
    CharClass.UPPER: r"\p{Lu}+",
    CharClass.UNSPACED: r"(?V1)[\p{L}&&[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}]]+",
}


@cache
def _build_char_class_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full(len(code_points), CharClass.SYMBOL, dtype=np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = char_class
    return table


def classify_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code point and ``CharClass`` of each character as two arrays."""
    code_points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    return code_points, _build_char_class_table().take(code_points)


def normalize_text(text: str) -> str:
    """Apply NFKC normalization and case folding."""
    return unicodedata.normalize("NFKC", text).casefold()


def hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes of the normalized texts, and each text's offsets into them.

    A word is a sequence of letters, marks and digits, or a single letter of a script without
    spaces between words.
    """
    normalized = [f" {normalize_text(text)}" for text in texts]
    code_points, classes = classify_characters("".join(normalized) + " ")
    in_word = classes <= CharClass.DIGIT.value
    is_unspaced = classes == CharClass.UNSPACED.value
    is_word_start = in_word[1:] & (~in_word[:-1] | is_unspaced[1:] | is_unspaced[:-1])
    text_starts = offsets(np.array([len(text) for text in normalized]))
    bounds = np.searchsorted(np.flatnonzero(is_word_start), text_starts)

    chars = code_points[in_word].astype(np.uint64)
    starts = np.flatnonzero(is_word_start[in_word[1:]])
    positions = np.arange(len(chars)) - np.repeat(
        starts, np.diff(starts, append=len(chars))
    )
    chars |= positions.view(np.uint64) << np.uint64(32)
    return np.add.reduceat(_mix_bits(chars), starts).view(np.int64), bounds


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each n-gram of ``size`` consecutive word hashes."""
    n_ngrams = max(len(word_hashes) - size + 1, 0)
    hashes = np.zeros(n_ngrams, dtype=np.uint64)
    for offset in range(size):
        hashes = hashes * HASH_MULTIPLIER + word_hashes[
            offset : offset + n_ngrams
        ].view(np.uint64)
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values *= HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values
