"""Text file reader that adds line numbers."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.expressions import derive_columns, summarize
from shoplake.operators.ordering import add_row_number, slice_by_range
from shoplake.sources.scratch import materialize

_FILE_SPLIT_COLUMNS = ["file_path", "split_start"]


def read_numbered_lines(
    spark: SparkSession, paths: str | list[str], separator: str | None = None
) -> DataFrame:
    """Read text files into rows of line_id, file_path, file_name, line_no and line_text.

    line_no starts at 1 in each file; line_id is sequential across all files, ordered by path.
    Large files are read in parallel, and only the per-split line counts are sorted. Without a
    ``separator``, LF, CRLF and CR are all treated as line terminators.
    """
    lines = materialize(
        spark.read.text(paths, lineSep=separator).selectExpr(
            "_metadata.file_path AS file_path",
            "_metadata.file_name AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    split_counts = summarize(
        lines, *_FILE_SPLIT_COLUMNS, size="count(*)", last_serial="max(serial)"
    )
    split_offsets = derive_columns(
        add_row_number(
            slice_by_range(split_counts, *_FILE_SPLIT_COLUMNS),
            "last_line_id",
            [],
            _FILE_SPLIT_COLUMNS,
            "size",
        ),
        last_line_no="sum(size) OVER (PARTITION BY file_path ORDER BY split_start)",
    )
    return lines.join(materialize(split_offsets), _FILE_SPLIT_COLUMNS).selectExpr(
        "last_line_id - (last_serial - serial) AS line_id",
        "file_path",
        "file_name",
        "last_line_no - (last_serial - serial) AS line_no",
        "line_text",
    )
