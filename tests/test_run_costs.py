"""Tests that pipeline runs read compressed feeds and shuffle only records with duplicate keys."""

from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.plans.runner import Run
from shoplake.sources.feeds import read_csv, write_csv
from shoplake.sources.lake import Lake
from shoplake.sources.schemas import PAYMENTS
from tests.support import (
    assert_same_rows,
    make_incompressible_rows,
    create_raw_df,
    get_stage_metrics,
    write_feeds,
)


def test_silver_deduplication_does_not_shuffle_unique_records(spark, tmp_path):
    rows = make_incompressible_rows(PAYMENTS, "failure_reason")
    feeds = write_feeds(tmp_path / "feeds", payments=rows + rows[:10])
    run = Run(Lake(spark, str(tmp_path / "lake")), DEFAULT_AS_OF, feeds)
    run.execute(["bronze"], "payments")
    shuffle_bytes = get_stage_metrics(
        spark,
        lambda: run.execute(["silver"], "payments_validated"),
        "shuffleWriteBytes",
    )
    assert sum(shuffle_bytes) < 100_000
    assert run.lake.count("payments_validated") == 1000


def test_gzipped_csv_round_trips_with_and_without_line_breaks(spark, tmp_path):
    for name, reason in {"flat": 'said "no", twice', "broken": "first\nsecond"}.items():
        raw_df = create_raw_df(
            spark, PAYMENTS, {"payment_id": "1", "failure_reason": reason}
        )
        write_csv(raw_df, str(tmp_path / name), gzipped=True)
        assert list((tmp_path / name).glob("*.csv.gz"))
        assert_same_rows(read_csv(spark, str(tmp_path / name), PAYMENTS), raw_df)
