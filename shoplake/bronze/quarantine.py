"""Line-by-line ingestion of corrupt CSV exports, with a quarantine for malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_csv, inline, isnotnull, isnull, when

from shoplake.bronze.ingest import IngestionBatch
from shoplake.functions.expressions import derive_columns, to_aliased_columns
from shoplake.operators.frames import union_all
from shoplake.sources.csv_records import CSV_DIALECT, sanitize_line
from shoplake.sources.lake import Lake
from shoplake.sources.schemas import Feed

CORRUPT_RECORD = "_corrupt_record"
_LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse numbered lines into the feed's columns, skipping headers and blank lines.

    Lines with the wrong number of fields keep their raw text in ``_corrupt_record``. Only the
    structure is validated here; unparseable values are handled in the silver layer.
    """
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": CORRUPT_RECORD}
    line = col("line_text")
    fields = from_csv(sanitize_line(line), feed.text_schema(CORRUPT_RECORD), options)
    data_lines_df = lines_df.filter("line_no != 1 AND trim(line_text) != ''")
    parsed_df = data_lines_df.select(*_LINEAGE_COLUMNS, line, inline(array(fields)))
    return parsed_df.withColumn(
        CORRUPT_RECORD, when(isnotnull(CORRUPT_RECORD), line)
    ).drop(line)


def ingest_lines(lake: Lake, lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Overwrite the feed's bronze table with valid lines and its quarantine with malformed ones.

    Returns the outcome of each line, read back from both tables. Valid rows keep their
    line_id in the bronze files so they can be traced to the source line.
    """
    parsed_df = parse_lines(lines_df, feed)
    is_valid = isnull(CORRUPT_RECORD)
    valid_df = IngestionBatch().stamp(
        parsed_df.filter(is_valid), feed.name, "file_name"
    )
    lake.write(feed.name, valid_df.drop("file_name", "line_no", CORRUPT_RECORD))

    quarantine_dir = quarantine_path(lake, feed)
    malformed_df = parsed_df.filter(~is_valid).select(*_LINEAGE_COLUMNS, CORRUPT_RECORD)
    malformed_df.write.parquet(quarantine_dir, mode="overwrite")

    accepted_df = lake.read(feed.name, extra_schema="line_id bigint").select(
        "*", *to_aliased_columns(file_name="_source_file", outcome="'accepted'")
    )
    quarantined_df = derive_columns(
        lake.spark.read.schema(malformed_df.schema).parquet(quarantine_dir),
        outcome="'quarantined'",
    )
    outcomes_df = union_all([accepted_df, quarantined_df])
    return outcomes_df.select(
        "line_id", "file_name", "outcome", *feed.columns, CORRUPT_RECORD
    )


def quarantine_path(lake: Lake, feed: Feed) -> str:
    """Return the quarantine directory for a feed's malformed lines."""
    return f"{lake.root}/quarantine/{feed.name}"
