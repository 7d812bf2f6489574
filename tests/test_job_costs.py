"""Tests that a job materializing its own silver inputs shuffles only duplicated records."""

from shoplake.plans.jobs import build_lake
from shoplake.sources.lake import Lake
from shoplake.sources.schemas import CLICKSTREAM
from tests.support import make_incompressible_rows, get_stage_metrics, write_feeds


def test_unique_events_are_written_without_shuffle(spark, tmp_path):
    rows = make_incompressible_rows(CLICKSTREAM, "page_url")
    root = str(tmp_path / "lake")
    feeds_dir = write_feeds(tmp_path / "feeds", clickstream=rows + rows[:10])

    def build_sessions() -> None:
        build_lake(spark, feeds_dir, ["clickstream_sessions"], root=root)

    assert sum(get_stage_metrics(spark, build_sessions, "shuffleWriteBytes")) < 100_000
    assert Lake(spark, root).count("clickstream_sessions") == 1000
