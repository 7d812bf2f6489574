"""Streaming ingestion of feed files from a landing folder."""

import re
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.session import use_utc
from shoplake.sources.feeds import read_csv
from shoplake.sources.schemas import Feed
from shoplake.sources.scratch import step_space

# By default, Spark ignores new files modified more than a week before the newest one it has seen.
_MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


class StreamTarget(Protocol):
    """A streaming sink whose tables share one folder and are updated from a feed."""

    feed: Feed
    folder: str

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of raw rows. Must be idempotent when the last batch is replayed."""

    def read(self) -> DataFrame:
        """Return the current rows."""


def start_feed_stream(
    spark: SparkSession,
    source_path: str,
    target: StreamTarget,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> StreamingQuery:
    """Start streaming files from ``source_path`` to the target, resuming from its checkpoint.

    With an interval such as '1 minute' the stream keeps polling for files; without one it stops
    once it has caught up. The checkpoint is stored in the target's folder to keep the two in sync.
    """

    def process_csv_batch(paths_df: DataFrame, batch_id: int) -> None:
        paths = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", row.path) for row in paths_df.collect()
        ]
        with step_space(spark):
            target.apply(read_csv(spark, paths, target.feed), batch_id)

    source_options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }
    reader = use_utc(spark).readStream.options(**source_options)
    if file_format == "csv":
        # The stream only lists new files, so that they are parsed the same way as in a batch job.
        stream_df = reader.load(source_path, "binaryFile", _BINARY_FILE_SCHEMA).select(
            "path"
        )
        writer = stream_df.writeStream.foreachBatch(process_csv_batch)
    else:
        stream_df = reader.load(source_path, file_format, target.feed.text_schema())
        writer = stream_df.writeStream.foreachBatch(target.apply)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{target.folder}/checkpoint"
    )
