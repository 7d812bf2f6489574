"""Add source and ingestion metadata to feed rows."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shoplake.functions.expressions import derive_columns
from shoplake.sources.csv_records import SOURCE_FILE


@dataclass(frozen=True)
class IngestionBatch:
    """A single ingestion run. All rows in the batch share its id and start time."""

    batch_id: str = field(default_factory=lambda: uuid.uuid4().hex[:8])
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def stamp(
        self, df: DataFrame, table: str, file_column: str = SOURCE_FILE
    ) -> DataFrame:
        """Add the five audit columns, taking each row's source file from ``file_column``."""
        return derive_columns(
            df,
            _source_table=lit(table),
            _source_file=file_column,
            **self.lineage(),
            _ingestion_date=lit(self.started_at.date().isoformat()),
        )

    def lineage(self) -> dict[str, Column]:
        """Return the two audit columns that are propagated to the silver layer."""
        return {
            "_batch_id": lit(self.batch_id),
            "_ingested_at": lit(self.started_at.isoformat(timespec="microseconds")),
        }
