"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, and each document passage is run as a query. Items scoring
above a threshold are verified by the n-gram overlap of their question and answer with the passage.
Long exact matches are also looked up by hash, since they may contribute little to an item's score.
The index is broadcast, so the documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shoplake.llm.arrays import concat_ranges, find_run_bounds
from shoplake.llm.batches import annotate_text, make_temp_column_name
from shoplake.llm.characters import hash_ngrams, hash_words
from shoplake.llm.wand import BlockMaxIndex
from shoplake.operators.joins import join_skewed
from shoplake.sources.scratch import materialize

# Impacts are quantized to integer millionths of an item's score against its own text.
_SCORE_SCALE = 1_000_000
_K1, _B = 1.2, 0.75


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that decide whether a passage leaks a benchmark item.

    The passage must reach ``min_score``, a fraction of the item's BM25 score against its own text.
    It must then match ``min_overlap`` of both question and answer, or ``min_question_alone`` of the
    question. A word matches if it is part of a shared n-gram of ``gram_words`` words; a shorter
    question or answer must match in full. Passages are sliding windows whose stride is the greater
    of ``stride_words`` and the longest item's length. They overlap by that item's length, so no
    match is lost at a boundary.

    Matching ``min_overlap`` of the whole item also counts, as does matching ``run_words``
    consecutive words regardless of score. If the benchmark provides answers separately, these
    matches must also cover ``min_overlap`` of the answer: a partial question with a different
    answer is not a leak.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    min_question_alone: float = 0.8
    gram_words: int = 4
    stride_words: int = 128
    run_words: int = 25


def flag_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    text_column: str = "text",
    item_id_column: str = "item_id",
    question_column: str = "text",
    answer_column: str | None = None,
    index_words: int = 2_000_000,
) -> DataFrame:
    """Add or replace the ``contaminated`` and ``leaks`` columns on every document.

    ``leaks`` lists item_id, question_overlap, answer_overlap and score for each leaked item, taken
    from its best-matching passage. Without an ``answer_column``, the last quarter of an item is
    treated as its answer. Matching ignores case, punctuation and spacing.

    Each broadcast index holds about ``index_words`` words. Larger benchmarks are sharded, which
    takes one pass over the documents per shard and does not change the result.

    Null and empty texts are never flagged, and long texts are searched in full. Duplicate documents
    and null IDs get no special handling. Items are deduplicated, and those whose question has no
    words never match. An answer with no words is not required to match, and its overlap is null.
    """
    tokenized = _tokenize_items(items, item_id_column, question_column, answer_column)
    n_items, n_words, max_len = tokenized.selectExpr(
        "count(*)", "sum(length)", "max(length)"
    ).first()
    weighted_items = _add_bm25_postings(
        tokenized, n_items, (n_words or 1) / (n_items or 1)
    )
    n_shards = math.ceil((n_words or 1) / index_words)
    if n_shards > 1:
        weighted_items = materialize(weighted_items)

    id_type = items.schema[item_id_column].dataType.simpleString()
    fields = f"item_id: {id_type}, question_overlap: double, answer_overlap: double, score: double"
    shard_columns = [make_temp_column_name() for _ in range(n_shards)]
    for shard, column in enumerate(shard_columns):
        shard_items = weighted_items.where(
            pmod(xxhash64("item"), lit(n_shards)) == shard
        )
        searcher = docs.sparkSession.sparkContext.broadcast(
            _LeakSearcher(
                shard_items.toArrow(),
                rule,
                max_len or 0,
                answers_stated=bool(answer_column),
            )
        )

        def search(texts: pa.Array, searcher=searcher) -> list[tuple]:
            return [(leaks,) for leaks in searcher.value.leaks(texts.to_pylist())]

        docs = annotate_text(
            docs, text_column, search, f"{column} array<struct<{fields}>>", 2**18
        )
        if shard + 1 < n_shards:
            docs = materialize(docs)
            searcher.unpersist()

    leaks = sort_array(concat(*shard_columns))
    return docs.withColumns({"contaminated": F.size(leaks) > 0, "leaks": leaks}).drop(
        *shard_columns
    )


def _tokenize_items(
    items: DataFrame, item_id: str, question: str, answer: str | None
) -> DataFrame:
    """Deduplicate items and materialize them with question and answer as arrays of word hashes."""

    def tokenize(texts: pa.Array) -> list[tuple]:
        words, bounds = hash_words(texts.to_pylist())
        return [(words[start:end],) for start, end in pairwise(bounds)]

    df = items.select(item_id, question, answer or lit(""))
    df = df.toDF("item_id", "question", "answer").distinct()
    df = annotate_text(df, "question", tokenize, "question array<bigint>")
    if answer:
        df = annotate_text(df, "answer", tokenize, "answer array<bigint>")
    else:
        df = df.withColumn("cut", expr("int(ceil(size(question) * 0.75))")).selectExpr(
            "item_id",
            "slice(question, 1, cut) AS question",
            "slice(question, cut + 1, size(question)) AS answer",
        )
    return materialize(
        df.where("size(question) > 0").selectExpr(
            "*",
            "size(question) + size(answer) AS length",
            "monotonically_increasing_id() AS item",
        )
    )


def _add_bm25_postings(items: DataFrame, n_items: int, mean_length: float) -> DataFrame:
    """Add ``postings``: each item's terms and their BM25 weights over the whole benchmark."""
    term_freqs = (
        items.select(
            "item", "length", explode(concat("question", "answer")).alias("term")
        )
        .groupBy("item", "length", "term")
        .agg(count("*").alias("tf"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("df"))
    tf = col("tf")
    doc_freq = col("df")
    length = col("length")
    idf = log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = idf * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * length / mean_length))
    postings = (
        join_skewed(term_freqs, doc_freqs, "term", "inner")
        .groupBy("item")
        .agg(collect_list(struct("term", weight.alias("weight"))).alias("postings"))
    )
    return items.join(postings, "item")


class _LeakSearcher:
    """A self-contained shard of items and their indexes, broadcast to tasks to detect leaks."""

    def __init__(
        self,
        items: pa.Table,
        rule: LeakRule,
        max_item_length: int,
        answers_stated: bool,
    ) -> None:
        self.rule = rule
        self.overlap = max_item_length
        self.answers_stated = answers_stated
        self.ids, self.questions, self.answers, postings = (
            items[name].combine_chunks()
            for name in ("item_id", "question", "answer", "postings")
        )
        item_idx = postings.value_parent_indices().to_numpy()
        terms, weights = (column.to_numpy() for column in postings.flatten().flatten())
        impacts = np.ceil(
            _SCORE_SCALE * weights / np.bincount(item_idx, weights)[item_idx]
        )
        self.index = BlockMaxIndex(terms, item_idx, impacts.astype(np.int64))
        self.terms = terms
        self.impacts = impacts
        self.bounds = find_run_bounds(item_idx)
        self.runs = _NgramIndex(
            [self._words(item) for item in range(len(items))], rule.run_words
        )

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        """Return the ID, overlap ratios and score of every item leaked by each text."""
        rule, best = self.rule, [{} for _ in texts]
        for text_idx, passage, item, score, has_long_match in self._retrieve(texts):
            q_overlap, a_overlap = (
                _compute_overlap_ratio(
                    field[item].values.to_numpy(), passage, rule.gram_words
                )
                for field in (self.questions, self.answers)
            )
            matches_both = min(q_overlap, a_overlap or 0) >= rule.min_overlap
            is_leak = matches_both or q_overlap >= rule.min_question_alone
            lacks_answer = (
                self.answers_stated
                and a_overlap is not None
                and a_overlap < rule.min_overlap
            )
            if not (is_leak or lacks_answer):
                item_overlap = _compute_overlap_ratio(
                    self._words(item), passage, rule.gram_words
                )
                is_leak = has_long_match or item_overlap >= rule.min_overlap
            if is_leak:
                leak = (q_overlap, a_overlap, min(score / _SCORE_SCALE, 1.0))
                best[text_idx][item] = max(leak, best[text_idx].get(item, leak))
        return [
            [(self.ids[item].as_py(), *leak) for item, leak in hits.items()]
            for hits in best
        ]

    def _words(self, item: int) -> np.ndarray:
        fields = (self.questions, self.answers)
        return np.concatenate([field[item].values.to_numpy() for field in fields])

    def _retrieve(
        self, texts: list[str]
    ) -> Iterator[tuple[int, np.ndarray, int, int, bool]]:
        """Yield candidates as (text index, passage words, item index, score, has_long_match).

        ``has_long_match`` is true if the candidate came from the n-gram index rather than BM25.
        """
        words, bounds = hash_words(texts)
        stride = max(self.rule.stride_words, self.overlap)
        n_passages = np.maximum(-((self.overlap - np.diff(bounds)) // stride), 1)
        text_idx = np.repeat(np.arange(len(texts)), n_passages)
        start = bounds[text_idx] + stride * concat_ranges(
            np.zeros_like(n_passages), n_passages
        )
        end = np.minimum(start + stride + self.overlap, bounds[text_idx + 1])

        query_ids = np.repeat(np.arange(len(text_idx)), end - start)
        term_ids = self.index.term_numbers(words)[concat_ranges(start, end - start)]
        threshold = max(math.ceil(self.rule.min_score * _SCORE_SCALE), 1)
        for hits in self.index.search(query_ids, term_ids, threshold):
            for passage, item, score in zip(
                *(column.tolist() for column in hits), strict=True
            ):
                yield text_idx[passage], words[
                    start[passage] : end[passage]
                ], item, score, False
        for passage, item in self.runs.search(words, start, end):
            tokens = words[start[passage] : end[passage]]
            span = slice(*self.bounds[item : item + 2])
            score = int(self.impacts[span] @ np.isin(self.terms[span], tokens))
            yield text_idx[passage], tokens, item, score, True


class _NgramIndex:
    """Inverted index from n-grams of ``size`` words to the items that contain them."""

    def __init__(self, items: list[np.ndarray], size: int) -> None:
        per_item = [hash_ngrams(words, size) for words in items]
        ngrams = np.concatenate([np.empty(0, np.uint64), *per_item])
        order = np.argsort(ngrams)
        self.item = np.repeat(
            np.arange(len(per_item)), [len(hashes) for hashes in per_item]
        )[order]
        self.size = size
        self.bounds = find_run_bounds(ngrams[order])
        self.known = pd.Index(ngrams[order][self.bounds[:-1]])

    def search(
        self, words: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (passage, item) pairs that share an n-gram, given passage bounds in ``words``."""
        ngram_ids = self.known.get_indexer(hash_ngrams(words, self.size))
        match_positions = np.flatnonzero(ngram_ids >= 0)
        first, last = np.searchsorted(match_positions, [start, end - self.size + 1])
        for passage in np.flatnonzero(first < last).tolist():
            hits = np.unique(ngram_ids[match_positions[first[passage] : last[passage]]])
            postings = concat_ranges(
                self.bounds[hits], self.bounds[hits + 1] - self.bounds[hits]
            )
            for item in np.unique(self.item[postings]).tolist():
                yield passage, item


def _compute_overlap_ratio(
    words: np.ndarray, passage: np.ndarray, ngram_size: int
) -> float | None:
    if not len(words):
        return None
    size = min(ngram_size, len(words))
    is_shared = np.isin(hash_ngrams(words, size), hash_ngrams(passage, size))
    return np.count_nonzero(np.convolve(is_shared, np.ones(size))) / len(words)
