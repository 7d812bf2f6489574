"""Helpers for running NumPy and Arrow code on bounded batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shoplake.llm.arrays import find_run_bounds, split_by_weight
from shoplake.sources import files
from shoplake.sources.scratch import create_app_scratch_folder

BatchIterator = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"


def map_batches(
    df: DataFrame,
    transform: Callable[[BatchIterator], BatchIterator],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow`` after distributing this package to the executors."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(transform, schema)


def annotate_text(
    df: DataFrame,
    text_column: str,
    annotator: Callable[[pa.Array], Iterable[tuple]],
    schema_ddl: str,
    chunk_bytes: int = 2**20,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` using a function that returns one tuple per text.

    ``annotator`` receives whole texts in chunks of about ``chunk_bytes``, with nulls replaced by
    empty strings. Only the text column is serialized to Python. Output columns overwrite existing
    columns of the same name.
    """
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def annotate_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        chunks = split_by_weight(pc.binary_length(texts).to_numpy(), chunk_bytes)
        return pa.concat_arrays(
            [pa.array(annotator(texts[chunk]), arrow_type) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    result = annotate_batch.asNondeterministic()(col(text_column).cast("string"))
    temp_column = make_temp_column_name()
    output_columns = {name: col(temp_column)[name] for name in schema.names}
    return (
        df.withColumn(temp_column, result).withColumns(output_columns).drop(temp_column)
    )


def make_temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with existing columns."""
    return f"_{uuid.uuid4().hex}"


def rebatch_by_group(
    batches: BatchIterator, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric keys so that no group spans two batches.

    Yields each batch with its group offsets. The caller must ensure that group sizes are bounded.
    """
    pending_group = None
    for batch in filter(len, batches):
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = find_run_bounds(*(combined[key].to_numpy() for key in keys))[:-1]
        pending_group = combined[bounds[-1] :]
        if len(bounds) > 1:
            yield combined[: bounds[-1]], bounds
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be preinstalled."""
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = f"{create_app_scratch_folder(spark, 'library')}/{_ARCHIVE_NAME}"
    files.create_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
