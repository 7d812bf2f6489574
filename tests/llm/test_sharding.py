"""Tests for writing shuffled shards, checked against the input rows."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shoplake.llm.sharding import fisher_yates, write_shuffled_shards
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_rows

ROWS = [(doc_id, generate_text(doc_id % 50, 20)) for doc_id in range(600)]


def collect_ordered_doc_ids(shards) -> list:
    return [row.doc_id for row in shards.orderBy("shard", "slot").collect()]


def test_fisher_yates_samples_permutations_uniformly():
    rng = np.random.default_rng(1)
    permutation_counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert (
        len(permutation_counts) == 24
        and 880 < min(permutation_counts.values())
        and max(permutation_counts.values()) < 1120
    )


def test_writes_each_row_once_to_balanced_shards_with_contiguous_slots(spark, tmp_path):
    rows = [*ROWS, *make_edge_case_rows(), *[(7777, "a third of all rows")] * 300]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    written_rows = collect_rows(
        write_shuffled_shards(docs, str(tmp_path / "out"), 5, bucket_bytes=20_000)
    )

    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        rows
    )
    assert {(row["bucket"], row["lot"], row["odd.name"]) for row in written_rows} == {
        ("mine",) * 3
    }
    for shard in range(5):
        shard_rows = [row for row in written_rows if row["shard"] == shard]
        assert len(shard_rows) in (181, 182)
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert 35 < sum(row["doc_id"] == 7777 for row in shard_rows) < 85
    for path in tmp_path.glob("out/shard=*/*.parquet"):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_order_is_random_and_depends_on_seed_not_partitioning(spark, tmp_path):
    def write_and_collect_ids(docs, dir_name, seed):
        path = str(tmp_path / dir_name)
        return collect_ordered_doc_ids(
            write_shuffled_shards(docs, path, 3, seed=seed, bucket_bytes=9_000)
        )

    docs = create_documents_df(spark, ROWS)
    shuffled_ids = write_and_collect_ids(docs, "a", 1)
    assert (
        shuffled_ids
        == write_and_collect_ids(docs.repartition(3), "b", 1)
        != write_and_collect_ids(docs, "c", 2)
    )
    assert abs(np.corrcoef(shuffled_ids, range(600))[0, 1]) < 0.15
    assert 0.43 < (np.diff(shuffled_ids) > 0).mean() < 0.57


@pytest.mark.parametrize("rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    written_rows = write_shuffled_shards(
        create_documents_df(spark, ROWS[:rows]), str(tmp_path / "out")
    ).collect()
    assert (
        len(
            {row.shard for row in written_rows if row.slot == 0 and 0 <= row.shard < 16}
        )
        == rows
    )


def test_raises_if_output_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_shuffled_shards(create_documents_df(spark, ROWS), str(tmp_path))
