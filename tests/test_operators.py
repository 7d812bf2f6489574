"""Tests comparing generic operators with reference implementations on multi-partition data."""

import random

import numpy as np
import pytest

from shoplake.functions.expressions import round_columns
from shoplake.operators.components import connected_components
from shoplake.operators.distributions import (
    unpivot_to_series,
    count_values,
    compute_dense_histogram,
    compute_percentiles,
)
from shoplake.operators.frames import create_literal_df
from shoplake.operators.joins import join_skewed
from shoplake.operators.ordering import (
    SLICE_COLUMN,
    add_previous_row,
    add_row_number,
    rank_descending,
    slice_by_range,
)
from shoplake.operators.profiles import approximate_quartiles
from tests.support import assert_same_rows, collect_by_key, collect_rows


@pytest.fixture
def rows(spark, settings):
    """Return skewed data with half the rows in group 0, null groups and values, and many ties."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(0, 3000, 1, 5).selectExpr(
        "id",
        "nullif(if(id % 2 = 0, 0, id % 41), 7) AS team",
        "pmod(hash(id), 9) AS day",
        "if(id % 13 = 0, NULL, double(hash(id, 1) % 300) / 4) AS amount",
    )


def test_add_previous_row_matches_window_row_number_and_lag(rows):
    partitioned_df = slice_by_range(rows, "team", "day", "id")
    assert partitioned_df.where("team = 0").select(SLICE_COLUMN).distinct().count() >= 4
    actual_df = add_previous_row(rows, ["team"], ["day", "id"])
    window = "OVER (PARTITION BY team ORDER BY day, id)"
    expected_df = rows.selectExpr(
        "*",
        f"bigint(row_number() {window}) AS position",
        f"lag(struct(day, id, amount)) {window} AS previous",
    )
    select_exprs = [*rows.columns, "position", "to_json(previous) AS previous"]
    assert_same_rows(
        actual_df.selectExpr(*select_exprs), expected_df.selectExpr(*select_exprs)
    )


@pytest.mark.parametrize(
    ("group", "partition"), [([], ""), (["team"], "PARTITION BY team")]
)
def test_add_row_number_matches_window_across_range_partitions(rows, group, partition):
    order_cols = ["day", "id"]
    numbered_df = add_row_number(
        slice_by_range(rows, *order_cols), "no", group, order_cols
    )
    expected_df = rows.selectExpr(
        "*", f"bigint(row_number() OVER ({partition} ORDER BY day, id)) AS no"
    )
    assert_same_rows(numbered_df.drop(SLICE_COLUMN), expected_df)


def test_rank_descending_matches_window_rank(rows):
    expected_df = rows.selectExpr(
        "*", "rank() OVER (PARTITION BY team ORDER BY amount DESC) AS place"
    )
    assert_same_rows(rank_descending(rows, "place", ["team"], "amount"), expected_df)


def test_percentiles_and_histograms_match_numpy(rows):
    columns = ["id", "day", "amount"]
    percentiles = [0, 20, 25, 50, 99, 100]
    counts = count_values(unpivot_to_series(rows, columns))
    actual_percentiles = collect_by_key(
        compute_percentiles(counts, percentiles), "series"
    )
    histograms = collect_by_key(compute_dense_histogram(counts, 8), "series")
    for series, column in enumerate(columns):
        values = [row[column] for row in collect_rows(rows) if row[column] is not None]
        assert [
            actual_percentiles[series][f"p{p}"] for p in percentiles
        ] == pytest.approx(np.percentile(values, percentiles))
        assert histograms[series]["bin_counts"] == np.histogram(values, 8)[0].tolist()


def test_histogram_puts_constant_values_in_first_bin(spark):
    values = unpivot_to_series(spark.range(5).selectExpr("3 AS x"), ["x"])
    assert compute_dense_histogram(values, 3).first().bin_counts == [5, 0, 0]


def test_approximate_quartiles_stay_within_rank_error_bound(spark):
    ids = spark.range(0, 200_000, 1, 7)
    df = ids.selectExpr("exp(hash(id) / 4e8) AS long_tail", "id % 3 AS few")
    pdf = df.toPandas()
    for name, row in collect_by_key(approximate_quartiles(df), "column_name").items():
        values = pdf[name].to_numpy()
        rank_tolerance = 0.001 * len(pdf) + 1
        assert (row["n_values"], row["min_value"]) == (len(values), values.min())
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75), (row["q1"], row["median"], row["q3"])
        ):
            assert (values < estimate).sum() <= quantile * len(values) + rank_tolerance
            assert (values <= estimate).sum() >= quantile * len(values) - rank_tolerance


def test_half_cent_rounds_away_from_zero_despite_float_error(spark):
    means = [(7730.514999999999,), (-7730.514999999999,), (7730.5149,), (None,)]
    rounded_df = round_columns(create_literal_df(spark, means, "mean double"), mean=2)
    assert [row.mean for row in rounded_df.collect()] == [
        7730.52,
        -7730.52,
        7730.51,
        None,
    ]


@pytest.mark.parametrize(("nulls_match", "label"), [(False, None), (True, "none")])
def test_join_skewed_is_null_safe_only_when_enabled(spark, nulls_match, label):
    left = create_literal_df(
        spark, [(1, "a"), (2, None), (3, "x")], "id int, code string"
    )
    right = create_literal_df(
        spark, [("a", "first"), (None, "none")], "code string, label string"
    )
    joined_df = join_skewed(left, right, "code", nulls_match=nulls_match).orderBy("id")
    assert joined_df.collect() == [(1, "a", "first"), (2, None, label), (3, "x", None)]


@pytest.mark.parametrize("in_one_task", ["true", "false"])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, settings, in_one_task
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": in_one_task})
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [(a, b) for a, b in chain + star + random_edges + chain[:5] if a != b]

    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    labels = collect_by_key(
        connected_components(create_literal_df(spark, edges, "a int, b int")), "node"
    )
    actual = {}
    for node, row in labels.items():
        actual.setdefault(row["component"], set()).add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )
    assert all(label in nodes for label, nodes in actual.items())
