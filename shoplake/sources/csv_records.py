"""Splittable CSV reader with support for multiline records.

A record ends at a line break (LF, CRLF or CR), unless the break is inside a quoted field whose
closing quote is followed by a comma or the end of a line. A line truncated inside a quoted field
is treated as a separate record, so it cannot consume subsequent lines. Blank records are skipped,
and the first non-blank record of each file is its header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    when,
)

from shoplake.functions.expressions import derive_columns, summarize
from shoplake.operators.joins import join_skewed
from shoplake.operators.ordering import add_previous_row, add_row_number, slice_by_range
from shoplake.sources.lines import read_numbered_lines
from shoplake.sources.scratch import materialize

# RFC 4180: quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
SOURCE_FILE = "_source_file"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = (
    rf'^(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,\r]*+[,\r])*+"{_QUOTED_TEXT}\z'
)
_HAS_LONE_QUOTE = rf'^{_QUOTED_TEXT}"'
_CLOSES_QUOTES = rf"{_HAS_LONE_QUOTE}(?![^,\r])"
_CR_DELIMITED_RECORD = rf'(?:(?<![^,\r])"{_QUOTED_TEXT}"(?![^,\r])|[^\r])++'

# Spark's CSV parser fails, even in permissive mode, on a line with over 20,480 fields.
_MAX_FIELDS = 20_000
_QUOTED_FIELD = rf'(?<![^,])"{_QUOTED_TEXT}"?'


def read_records(spark: SparkSession, paths: str | list[str], schema: str) -> DataFrame:
    """Read CSV files with headers as string columns, adding the file path as ``_source_file``.

    If no line ends inside quotes, each line is one record and no shuffle is needed.
    """
    # count() scans all files in parallel, whereas isEmpty() would start with a single task.
    if (
        not spark.read.text(paths)
        .filter(_ends_inside_quotes(col("value")))
        .limit(1)
        .count()
    ):
        df = spark.read.schema(schema).options(**CSV_DIALECT).csv(paths, header=True)
        return df.withColumn(SOURCE_FILE, col("_metadata.file_path"))

    merged = _merge_multiline_records(read_numbered_lines(spark, paths, separator="\n"))
    text = col("line_text")
    cr_records = when(
        text.contains("\r"), regexp_extract_all(text, lit(_CR_DELIMITED_RECORD), 0)
    )
    records = materialize(
        merged.select(
            "file_path", "line_id", posexplode(cr_records.otherwise(array(text)))
        )
        .filter(col("col").rlike(r"[^\x00-\x20]"))
        .selectExpr(
            f"file_path AS {SOURCE_FILE}",
            "struct(line_id, pos) AS place",
            "col AS record",
        )
    )
    header_positions = summarize(records, SOURCE_FILE, header="min(place)")
    fields = from_csv(sanitize_line(col("record")), schema, CSV_DIALECT)
    data_records = join_skewed(records, header_positions, SOURCE_FILE).filter(
        "place > header"
    )
    return data_records.select(inline(array(fields)), SOURCE_FILE)


def sanitize_line(line: Column) -> Column:
    """Close an unterminated quote. Lines with too many fields become a malformed placeholder."""
    delimiter_count = regexp_count(regexp_replace(line, _QUOTED_FIELD, ""), lit(","))
    has_too_many_fields = (octet_length(line) > _MAX_FIELDS) & (
        delimiter_count > _MAX_FIELDS
    )
    repaired_line = when(_ends_inside_quotes(line), concat(line, lit('"'))).otherwise(
        line
    )
    return when(has_too_many_fields, "-").otherwise(repaired_line)


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, keeping the first line_id."""
    tagged_lines = lines.join(_find_multiline_records(lines), "line_id", "left")
    merged = summarize(
        tagged_lines.filter("record_no IS NOT NULL"),
        "file_path",
        "record_no",
        line_id="min(line_id)",
        line_text=r"array_join(sort_array(collect_list((line_id, line_text))).line_text, '\n')",
    ).drop("record_no")
    return merged.union(tagged_lines.filter("record_no IS NULL").select(merged.columns))


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Materialize line_id and record_no for every line of a multiline record.

    Only lines with an unescaped quote affect the quote state. Most reset it: they end inside or
    outside quotes regardless of the incoming state. After a reset, each subsequent line that would
    open a quoted field toggles the state.
    """
    text = col("line_text")
    partition_by = ["file_path"]
    order_by = ["line_id"]
    quote_flags = derive_columns(
        lines.filter(text.rlike(_HAS_LONE_QUOTE)),
        opens=_ends_inside_quotes(text),
        closes=text.rlike(_CLOSES_QUOTES),
        reopens=_ends_inside_quotes(concat(lit('"'), text)),
    ).select(*partition_by, *order_by, "opens", "closes", "reopens")
    resets_state = "int(NOT closes OR opens = reopens)"
    segments = add_row_number(
        slice_by_range(quote_flags, *order_by),
        "stretch",
        partition_by,
        order_by,
        resets_state,
    )
    quote_states = add_row_number(
        segments, "flips", [*partition_by, "stretch"], order_by, "int(opens)"
    )
    is_continuation = "(closes AND previous.flips % 2 <=> 1)"
    with_previous = add_previous_row(quote_states, partition_by, order_by)
    numbered = add_row_number(
        with_previous,
        "record_no",
        partition_by,
        order_by,
        f"int(NOT {is_continuation})",
    )
    spanned_line_ids = "explode(sequence(previous.line_id, line_id)) AS line_id"
    return materialize(
        numbered.filter(is_continuation)
        .selectExpr("record_no", spanned_line_ids)
        .distinct()
    )
