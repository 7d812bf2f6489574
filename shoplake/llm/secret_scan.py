"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts candidates. The forest scores each one on its length, character
transitions, dictionary coverage, document path and surrounding context. The trained trees are
evaluated as a SQL expression, so a scan is a single pass in the JVM with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from shoplake.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    build_feature_expressions,
)
from shoplake.sources.scratch import materialize

REDACTED = "<redacted>"

_CANDIDATE_FIELDS = ("value", "before", "after", "path")
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_PIECES_PER_RUN = 128


class TreeNode(NamedTuple):
    """A decision node that branches to ``low`` if the feature is <= ``value``, else to ``high``.

    A leaf points to itself, and its value is the probability that the candidate is a secret.
    """

    feature: int
    value: float
    low: int
    high: int


@dataclass(frozen=True)
class SecretScanner:
    """A trained scanner: its dictionary, flattened tree nodes, root indices and score threshold."""

    dictionary: Sequence[str]
    nodes: Sequence[TreeNode]
    roots: Sequence[int]
    threshold: float = 0.5

    def scan(
        self,
        docs: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        path_column: str | None = None,
    ) -> DataFrame:
        """Return one row per candidate: doc_id, start, length, preview, score and is_secret.

        start (zero-based) and length are in code points. preview is a short prefix of the value, so
        the output does not expose secrets. Scores at or above the threshold are flagged as secrets.

        Texts are scanned in full; null or empty text produces no rows. A null path is treated as
        empty. Duplicate rows produce duplicate findings, and other columns are ignored.
        """
        texts_df = docs.select(id_column, text_column, path_column or lit(""))
        texts_df = texts_df.toDF("doc_id", "text", "path").filter(
            col("text").rlike(CANDIDATE_PATTERN)
        )

        # Compute offsets from block sums plus a remainder to avoid quadratic time on many candidates.
        def build_slice_sum_sql(array_sql: str, start: str, length: str) -> str:
            return f"aggregate(slice({array_sql}, {start} + 1, {length}), 0, (a, b) -> a + b)"

        block_size = _PIECES_PER_RUN
        findings_sql = f"""
            transform(slice(pieces, 1, size(pieces) - 1), (p, i) -> named_struct(
                'start', {build_slice_sum_sql("runs", "0", f"int(i / {block_size})")}
                    + {build_slice_sum_sql("sizes", f"i - i % {block_size}", f"i % {block_size}")} + length(p.gap),
                'length', length(p.value),
                'preview', left(p.value, least(4, int(length(p.value) / 4))),
                'score', p.score))
        """
        block_sum_sql = build_slice_sum_sql(
            "sizes", f"r * {block_size}", str(block_size)
        )
        bound_findings_sql = _bind_sql_variables(
            findings_sql,
            pieces=self._pieces("text", "path"),
            sizes="transform(pieces, p -> length(p.gap) + length(nvl(p.value, '')))",
            runs=f"transform(sequence(0, int(size(sizes) / {block_size})), r -> {block_sum_sql})",
        )
        findings_df = texts_df.selectExpr("doc_id", f"inline({bound_findings_sql})")
        return findings_df.withColumn("is_secret", col("score") >= self.threshold)

    def redact(
        self,
        docs: DataFrame,
        *,
        text_column: str = "text",
        path_column: str | None = None,
    ) -> DataFrame:
        """Replace each secret with ``<redacted>``, preserving all rows, columns and other text."""

        def redact_piece(piece: Column) -> Column:
            replacement = when(piece.score >= self.threshold, REDACTED).otherwise(
                piece.value
            )
            return concat_ws("", piece.gap, replacement)

        text = col(text_column)
        pieces_sql = self._pieces(
            f"`{text_column}`", f"`{path_column}`" if path_column else "''"
        )
        redacted_text = array_join(transform(F.expr(pieces_sql), redact_piece), "")
        return docs.withColumn(
            text_column,
            when(text.rlike(CANDIDATE_PATTERN), redacted_text).otherwise(text),
        )

    def _pieces(self, text_sql: str, path_sql: str) -> str:
        """Build SQL that splits text into structs of gap (preceding text), candidate value and score.

        The last piece holds the trailing text and has a null value and score.
        """
        feature_exprs = build_feature_expressions(self.dictionary)
        score_sql = _bind_sql_variables(
            self._vote(),
            c=f"""named_struct(
                'value', found[i],
                'before', right(gap, {CONTEXT_CHARS}),
                'after', left(gaps[i + 1], {CONTEXT_CHARS}),
                'path', document.path)""",
            features=f"array({', '.join(feature_exprs.values())})",
        )
        return _bind_sql_variables(
            f"""transform(gaps, (gap, i) -> named_struct(
                'gap', gap,
                'value', get(found, i),
                'score', if(i < size(found), {score_sql}, NULL)))""",
            document=f"named_struct('text', {text_sql}, 'path', coalesce(string({path_sql}), ''))",
            found=f"regexp_extract_all(document.text, r'{CANDIDATE_PATTERN}', 0)",
            gaps=f"split(document.text, r'{CANDIDATE_PATTERN}')",
        )

    def _vote(self) -> str:
        """Build SQL that averages the trees' predictions for the ``features`` array."""

        def get_height(node_index: int) -> int:
            node = self.nodes[node_index]
            return (
                0
                if node.low == node_index
                else 1 + max(get_height(node.low), get_height(node.high))
            )

        feature_sql, value_sql, low_sql, high_sql = map(
            _array_literal, zip(*self.nodes, strict=True)
        )
        next_node_sql = f"if(features[{feature_sql}[node]] <= {value_sql}[node], {low_sql}[node], {high_sql}[node])"
        levels_sql = f"array_repeat(0, {max(map(get_height, self.roots))})"
        leaf_sql = f"aggregate({levels_sql}, root, (node, level) -> {next_node_sql})"
        roots_sql = _array_literal(self.roots)
        return f"aggregate({roots_sql}, 0D, (votes, root) -> votes + {value_sql}[{leaf_sql}]) / size({roots_sql})"


def train_secret_scanner(
    findings_df: DataFrame,
    dictionary: Sequence[str],
    *,
    trees: int = 20,
    max_depth: int = 10,
    max_findings: int = 100_000,
    seed: int = 42,
) -> SecretScanner:
    """Train a random forest on labelled findings: value, before, after, path and is_secret.

    ``before`` and ``after`` are the text around the value. At most ``max_findings`` distinct rows
    are sampled by hash. Null strings are treated as empty and unlabelled rows are skipped. With no
    training data, the scanner flags every candidate as a secret.
    """
    feature_exprs = build_feature_expressions(dictionary)
    candidate = struct(
        *(coalesce(name, lit("")).alias(name) for name in _CANDIDATE_FIELDS)
    )
    train_df = (
        findings_df.filter("is_secret IS NOT NULL")
        .select(candidate.alias("c"), col("is_secret").cast("double").alias("label"))
        .distinct()
        .orderBy(xxhash64("c", "label"))
        .limit(max_findings)
    )
    feature_columns = (
        f"double({expr}) AS {name}" for name, expr in feature_exprs.items()
    )
    train_df = materialize(train_df.selectExpr("label", *feature_columns))
    if train_df.isEmpty():
        return SecretScanner(dictionary, [TreeNode(0, 1.0, 0, 0)], [0])

    # For 0/1 labels, variance gives the same splits as Gini impurity; leaf means are probabilities.
    regressor = RandomForestRegressor(numTrees=trees, maxDepth=max_depth, seed=seed)
    regressor.setMinInstancesPerNode(3).setFeatureSubsetStrategy("0.5")
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    debug_strings = (
        tree.toDebugString
        for tree in regressor.fit(assembler.transform(train_df)).trees
    )
    nodes: list[TreeNode] = []
    roots = [_parse_tree(iter(text.splitlines()[1:]), nodes) for text in debug_strings]
    return SecretScanner(dictionary, nodes, roots)


def _parse_tree(lines: Iterator[str], nodes: list[TreeNode]) -> int:
    """Parse a tree's depth-first debug string, append to ``nodes`` and return the root index."""
    line = next(lines)
    if split_match := _TREE_SPLIT_PATTERN.search(line):
        low = _parse_tree(lines, nodes)
        _ = next(lines)
        high = _parse_tree(lines, nodes)
        nodes.append(TreeNode(int(split_match[1]), float(split_match[2]), low, high))
    else:
        nodes.append(TreeNode(0, float(line.split()[-1]), len(nodes), len(nodes)))
    return len(nodes) - 1


def _array_literal(numbers: Sequence[float]) -> str:
    """Build a SQL array from one string, as thousands of literals slow parsing and planning."""
    element_type = "int" if isinstance(numbers[0], int) else "double"
    return f"CAST(split('{' '.join(map(str, numbers))}', ' ') AS array<{element_type}>)"


def _bind_sql_variables(body: str, **bindings: str) -> str:
    """Wrap ``body`` in SQL that evaluates each expression once, in order, and binds it by name."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
