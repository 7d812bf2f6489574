"""Spark SQL patterns and feature expressions for detecting and classifying candidate secrets."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, lit, regexp_extract_all

CONTEXT_CHARS = 48

_SHORTEST_WORD, _LONGEST_WORD = 4, 12
_WORDS_PER_BUCKET = 4

# These Java regexes are embedded in SQL string literals, so quotes are escaped as \x22 and \x27.
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_CREDENTIAL_NAME = (
    "password|passwd|passphrase|pass|pwd|secret|token|key|credential|auth|bearer"
)
_PRIVATE_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+"
    r"-----END [A-Z ]{0,20}PRIVATE KEY-----"
)
_URL_PASSWORD = r"(?<=:)(?<=://[\w.-]{1,40}:)[^\s@/]{3,200}+(?=@)"
_ASSIGNED_VALUE = (
    r"(?<=[=:\x22\x27]|[=:] )"
    rf"(?<=(?i:{_CREDENTIAL_NAME})[\x22\x27]? ?[=:] ?[\x22\x27]?)[^\s\x22\x27,;]{{6,}}+"
)
_LONG_TOKEN = (
    rf"(?<!{_TOKEN_CHAR})(?![A-Z]?[a-z]++(?!{_TOKEN_CHAR}))"
    rf"{_TOKEN_CHAR}{{16,}}+(?:\.{_TOKEN_CHAR}{{16,}}+){{0,2}}={{0,2}}"
)
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?:{_PRIVATE_KEY_BLOCK}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"

# Published key and token prefixes of common providers and formats.
_PROVIDER_PREFIX = (
    "AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|"
    "xox[abprs]-|[rs]k_live_|sk-|eyJ|-----BEGIN"
)
_DIGEST_WORD = (
    "commit|revision|sha[0-9]*|md5|checksum|digest|hash|integrity|etag|uuid|id|base64"
)
_SAMPLE_WORD = "example|sample|dummy|fake|placeholder|your|changeme|redacted|xxxx"


def _match_ratio_sql(pattern: str) -> str:
    return f"regexp_count(c.value, r'{pattern}') / greatest(length(c.value), 1)"


def _match_flag_sql(text_sql: str, pattern: str) -> str:
    return f"int({text_sql} RLIKE r'{pattern}')"


def build_feature_expressions(dictionary: Sequence[str]) -> dict[str, str]:
    """Build SQL for each feature of a candidate ``c``, a struct of value, before, after and path."""
    return {
        "length": "length(c.value)",
        "class_changes": _match_ratio_sql("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "digit_changes": _match_ratio_sql("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_changes": _match_ratio_sql("[a-z](?=[A-Z])"),
        "vowel_changes": _match_ratio_sql("(?i)[aeiou](?=[a-z&&[^aeiou]])"),
        "repeats": _match_ratio_sql(r"(.)(?=\1)"),
        "digits": _match_ratio_sql("[0-9]"),
        "separators": _match_ratio_sql("[-_./]"),
        "hexadecimal": _match_flag_sql("c.value", "^[0-9a-fA-F-]++$"),
        "code_like": _match_flag_sql("c.value", r"^[$<{%]|[(\[]"),
        "issuer_prefix": _match_flag_sql("c.value", f"^(?:{_PROVIDER_PREFIX})"),
        "sample_word": _match_flag_sql("c.value", f"(?i){_SAMPLE_WORD}"),
        "dictionary_coverage": _dictionary_coverage_sql(dictionary),
        "test_path": _match_flag_sql(
            "c.path", r"(?i)(?<![a-z])(?:test|example|fixture|sample|docs/)"
        ),
        "settings_path": _match_flag_sql(
            "c.path", r"(?i)\.env|secret|credential|config|settings|\.ya?ml"
        ),
        "generated_path": _match_flag_sql(
            "c.path", r"(?i)[-.]lock|\.sum$|\.min\.|\.map$|\.svg$"
        ),
        "credential_before": _match_flag_sql(
            "c.before", rf"(?i)(?:{_CREDENTIAL_NAME})(?: is)?\W{{0,6}}$"
        ),
        "login_before": _match_flag_sql("c.before", r"://[\w.-]+:$"),
        "digest_before": _match_flag_sql(
            "c.before", rf"(?i)(?<![a-z])(?:{_DIGEST_WORD})\W{{0,6}}$"
        ),
        "sample_nearby": _match_flag_sql(
            "concat(c.before, ' ', c.after)", rf"(?i)\b(?:{_SAMPLE_WORD})\b(?!\.\w)"
        ),
    }


def _dictionary_coverage_sql(dictionary: Sequence[str]) -> str:
    """Build SQL for the fraction of characters covered by dictionary words, ignoring case."""
    # Encode the dictionary as a hash table in a single literal to keep the query plan small.
    buckets: list[list[str]] = [
        [] for _ in range(len(dictionary) // _WORDS_PER_BUCKET + 1)
    ]
    for word in filter(str.isalpha, map(str.lower, dictionary)):
        buckets[zlib.crc32(word.encode()) % len(buckets)].append(word)
    hash_table_sql = f"split('{' '.join(map(','.join, buckets))}', ' ')"
    bucket_sql = f"{hash_table_sql}[int(crc32(left(ahead, n)) % {len(buckets)})]"
    longest_matches_sql = f"""
        transform(
            regexp_extract_all(lower(c.value), '(?s)(?=(.{{1,{_LONGEST_WORD}}}))'),
            ahead -> array_max(filter(
                sequence({_SHORTEST_WORD}, {_LONGEST_WORD}),
                n -> n <= length(ahead) AND find_in_set(left(ahead, n), {bucket_sql}) > 0)))
    """
    return f"""
        aggregate(
            {longest_matches_sql},
            named_struct('covered', 0, 'reach', 0),
            (so_far, word) -> named_struct(
                'covered', so_far.covered + int(greatest(so_far.reach, word) > 0),
                'reach', greatest(so_far.reach, word, 1) - 1)
        ).covered / greatest(length(c.value), 1)
    """


def get_frequent_words(
    docs: DataFrame, max_words: int = 5_000, text_column: str = "text"
) -> list[str]:
    """Return the ``max_words`` most frequent lowercase words as a corpus-specific dictionary."""
    pattern = rf"(?<!\S)[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![^\s.,])"
    words_df = docs.select(explode(regexp_extract_all(text_column, lit(pattern), 0)))
    word_counts_df = (
        words_df.toDF("word").groupBy("word").count().orderBy(desc("count"), "word")
    )
    return [row.word for row in word_counts_df.take(max_words)]
