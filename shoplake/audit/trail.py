"""Read and write a lake's audit trail and step log.

Both are append-only directories of small JSON Lines files. They are written without running a
Spark job, so failures can be recorded even when the executors are down.
"""

import json
import logging
import secrets
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from shoplake.operators.frames import create_literal_df
from shoplake.session import use_utc
from shoplake.sources import files
from shoplake.sources.lines import read_numbered_lines

log = logging.getLogger(__name__)

EVENT_SCHEMA = """id bigint, run_id string, event_type string, ts timestamp, run_name string,
    layer string, table_name string, status string, duration_s double, row_count bigint,
    path string, rule_name string, column_name string, metric double, threshold double,
    message string, error_type string, error_message string"""

_EVENTS_PATH = "logs/audit_events"
_STEP_LOG_PATH = "logs/run_log"


class AuditTrail:
    """Audit logger for one run. Write failures log a warning and never fail the run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.run_id = secrets.token_hex(5)
        self._last_id = 0
        self._recorded: list[dict] = []
        self._unsaved: dict[str, list[dict]] = {_EVENTS_PATH: [], _STEP_LOG_PATH: []}

    def record(self, event_type: str, **fields: str | float | None) -> None:
        """Buffer an event, to be flushed when the next step starts or the run ends."""
        event = {"id": self._next_id(), "run_id": self.run_id, "event_type": event_type}
        self._recorded.append({**event, "ts": _utc_now_iso(), **fields})
        self._unsaved[_EVENTS_PATH].append(self._recorded[-1])

    def events(self) -> DataFrame:
        """Return this run's events from memory, whether or not they were flushed."""
        json_df = create_literal_df(
            self.spark, [(json.dumps(e),) for e in self._recorded], "line string"
        )
        return json_df.select(from_json("line", EVENT_SCHEMA).alias("event")).select(
            "event.*"
        )

    @contextmanager
    def run(self, name: str, **details: str | None) -> Iterator[None]:
        """Record the start and end of the run, marking it as failed if the block raises."""
        start_time, status = time.monotonic(), "failed"
        self.record("pipeline_start", run_name=name, **details)
        try:
            yield
            status = "success"
        finally:
            self.record(
                "pipeline_end",
                run_name=name,
                status=status,
                duration_s=_elapsed_seconds(start_time),
            )
            self._save()

    @contextmanager
    def step(self, layer: str, table: str) -> Iterator[None]:
        """Record a step's start and its completion or failure. Exceptions are re-raised."""
        step_fields = {"layer": layer, "table_name": table}
        log_record = {"timestamp": _utc_now_iso(), "layer": layer, "table": table}
        self.record("step_start", **step_fields)
        self._save()
        start_time = time.monotonic()
        try:
            yield
        except BaseException as error:
            log_record |= {
                "status": "failed",
                "duration_s": _elapsed_seconds(start_time),
                "error": str(error),
            }
            error_fields = {
                "error_type": type(error).__name__,
                "error_message": str(error),
            }
            self.record(
                "step_failed",
                **step_fields,
                duration_s=log_record["duration_s"],
                **error_fields,
            )
            raise
        else:
            log_record |= {
                "status": "success",
                "duration_s": _elapsed_seconds(start_time),
                "error": None,
            }
            self.record(
                "step_complete", **step_fields, duration_s=log_record["duration_s"]
            )
        finally:
            self._unsaved[_STEP_LOG_PATH].append(log_record)
            log.info(
                "%s/%s: %s in %.2f s",
                layer,
                table,
                log_record["status"],
                log_record["duration_s"],
            )

    def _next_id(self) -> int:
        self._last_id = max(self._last_id + 1, time.time_ns())
        return self._last_id

    def _save(self) -> None:
        for log_dir, records in self._unsaved.items():
            if not records:
                continue
            path = f"{self.root}/{log_dir}/{self._next_id()}-{self.run_id}.json"
            payload = "".join(json.dumps(record) + "\n" for record in records)
            try:
                files.create_file(self.spark, path, payload.encode())
            except Exception as error:
                log.warning("Could not write %s; will try again: %s", path, error)
            else:
                records.clear()


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat(timespec="microseconds")


def _elapsed_seconds(start_time: float) -> float:
    return round(time.monotonic() - start_time, 2)


def read_events(spark: SparkSession, source: str) -> DataFrame:
    """The audit events of a lake, or those exported to ``audit_events.parquet`` in a folder."""
    reader = use_utc(spark).read.schema(EVENT_SCHEMA)
    if files.exists(spark, export_path := f"{source}/audit_events.parquet"):
        return reader.parquet(export_path)
    if files.exists(spark, events_path := f"{source}/{_EVENTS_PATH}"):
        return reader.json(events_path, mode="DROPMALFORMED")
    return create_literal_df(spark, [], EVENT_SCHEMA)


def read_step_log(spark: SparkSession, source: str) -> DataFrame:
    """Read line_id and line_text from a lake's step log or a ``run_log_lines.parquet`` export."""
    schema = "line_id bigint, line_text string"
    use_utc(spark)
    if files.exists(spark, export_path := f"{source}/run_log_lines.parquet"):
        return spark.read.schema(schema).parquet(export_path)
    if files.exists(spark, step_log_path := f"{source}/{_STEP_LOG_PATH}"):
        return read_numbered_lines(spark, step_log_path).select("line_id", "line_text")
    return create_literal_df(spark, [], schema)
