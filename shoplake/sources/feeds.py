"""I/O for raw feeds, delivered as ``<feed>.csv`` or ``raw_<feed>.parquet``.

Either path may be a single file or a directory. CSV files in a directory may be gzipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoplake.session import use_utc
from shoplake.sources import files
from shoplake.sources.csv_records import CSV_DIALECT, SOURCE_FILE, read_records
from shoplake.sources.schemas import Feed

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_feed(
    spark: SparkSession, folder: str, feed: Feed, with_file: bool = False
) -> DataFrame:
    """Read a feed as string columns, adding ``_source_file`` if ``with_file`` is set."""
    use_utc(spark)
    csv_path = f"{folder}/{feed.name}.csv"
    parquet_path = f"{folder}/raw_{feed.name}.parquet"
    if files.exists(spark, csv_path):
        return read_csv(spark, csv_path, feed, with_file)
    if files.exists(spark, parquet_path):
        df = spark.read.schema(feed.text_schema()).parquet(parquet_path)
        return (
            df.withColumn(SOURCE_FILE, col("_metadata.file_path")) if with_file else df
        )
    raise FileNotFoundError(
        f"Feed '{feed.name}' is missing: no {csv_path} and no {parquet_path}"
    )


def read_csv(
    spark: SparkSession, paths: str | list[str], feed: Feed, with_file: bool = False
) -> DataFrame:
    """Read CSV files with headers. Empty strings become null; other values are unchanged."""
    df = read_records(spark, paths, feed.text_schema())
    return df if with_file else df.drop(SOURCE_FILE)


def write_csv(
    df: DataFrame, path: str, rows_per_file: int = 500_000, gzipped: bool = False
) -> None:
    """Write CSV files with headers to a new directory, in the format ``read_csv`` expects."""
    options = CSV_DIALECT | (_FAST_GZIP_OPTIONS if gzipped else {})
    df.write.options(**options, maxRecordsPerFile=rows_per_file).csv(path, header=True)
