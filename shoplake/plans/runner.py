"""Batch pipeline runner: raw feeds through bronze, silver, gold, features and the quality gate."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from shoplake.audit.queries import summarize_steps
from shoplake.audit.trail import AuditTrail, read_events
from shoplake.bronze.ingest import IngestionBatch
from shoplake.functions.expressions import derive_columns, summarize
from shoplake.plans.tables import StoredTables
from shoplake.quality.gate import enforce_gate
from shoplake.quality.rules import Limits
from shoplake.sources.feeds import read_feed
from shoplake.sources.lake import LAYER_BY_TABLE, LAYERS, QUALITY_REPORT, Lake
from shoplake.sources.schemas import FEEDS
from shoplake.sources.scratch import step_space
from shoplake.sources.serving import ServingDatabase

log = logging.getLogger(__name__)

# Precedes the as-of date in the message of a run's start event.
_AS_OF_PREFIX = "as of "


def get_tables_to_build(layers: Sequence[str], table: str | None = None) -> list[str]:
    """Return the tables in the given layers in dependency order, or only ``table`` if specified."""
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"Unknown layers {sorted(unknown)}; known layers: {LAYERS}")
    tables = [
        name
        for name in LAYER_BY_TABLE
        if LAYER_BY_TABLE[name] in layers and table in (None, name)
    ]
    if not tables:
        raise ValueError(f"No table '{table}' in the layers {list(layers)}")
    return tables


def add_audit_columns(df: DataFrame, layer: str, as_of: date) -> DataFrame:
    """Add the layer's audit columns, which record when the table was built."""
    now = current_timestamp()
    audit_columns_by_layer = {
        "silver": {"_silver_processed_at": now},
        "gold": {"_gold_updated_at": now},
        "features": {"_feature_snapshot_date": lit(as_of), "_feature_created_at": now},
    }
    return derive_columns(df, **audit_columns_by_layer.get(layer, {}))


class Run:
    """A single audited pipeline run against a lake.

    Each step overwrites one table and reads only stored upstream tables, so any step or layer can
    be rerun. The run stops at the first failed step and raises its error.
    """

    def __init__(
        self,
        lake: Lake,
        as_of: date,
        feed_folder: str | None = None,
        serving: ServingDatabase | None = None,
        limits: Limits = Limits(),
    ):
        self.lake = lake
        self.as_of = as_of
        self.feed_folder = feed_folder
        self.serving = serving
        self.limits = limits
        self.audit = AuditTrail(lake.spark, lake.root)
        self.run_id = self.audit.run_id
        self._batch = IngestionBatch()

    def execute(self, layers: Sequence[str] = LAYERS, table: str | None = None) -> None:
        """Build the layers' tables in dependency order, or only ``table`` if specified."""
        tables = get_tables_to_build(layers, table)
        if tables[0] in FEEDS and not self.feed_folder:
            raise ValueError("The bronze layer needs a folder of feeds")

        selected_layers = dict.fromkeys(LAYER_BY_TABLE[name] for name in tables)
        run_name = (
            "full" if len(tables) == len(LAYER_BY_TABLE) else "+".join(selected_layers)
        )
        inputs = StoredTables(self.lake, self.as_of)
        scratch_path = f"{self.lake.root}/scratch"
        with self.audit.run(
            run_name, message=f"{_AS_OF_PREFIX}{self.as_of}", table_name=table
        ):
            for name in tables:
                with self.audit.step(LAYER_BY_TABLE[name], name), step_space(
                    self.lake.spark, scratch_path
                ):
                    self._step(name, inputs)

    def steps(self) -> DataFrame:
        """Return the steps this run has started, even if the audit trail could not be written."""
        return summarize_steps(self.audit.events())

    def _step(self, table: str, inputs: StoredTables) -> None:
        layer = LAYER_BY_TABLE[table]
        if layer == "bronze":
            raw_df = read_feed(
                self.lake.spark, self.feed_folder, FEEDS[table], with_file=True
            )
            df = self._batch.stamp(raw_df, table)
        elif table == QUALITY_REPORT:
            df = inputs.build(table, limits=self.limits)
        else:
            df = add_audit_columns(inputs.build_to_store(table), layer, self.as_of)
        self.lake.write(table, df)
        self.lake.mark_as_of(table, self.as_of)
        self._record_row_count(table)

        if layer == "gold" and self.serving:
            self.serving.publish(self.lake.read(table), table)
        if table == QUALITY_REPORT:
            self._enforce_report()

    def _record_row_count(self, table: str) -> None:
        metadata = {
            "layer": LAYER_BY_TABLE[table],
            "table_name": table,
            "path": self.lake.path(table),
        }
        try:
            self.audit.record(
                "table_stats", **metadata, row_count=self.lake.count(table)
            )
        except Exception as error:
            log.warning("Could not count the rows of %s: %s", table, error)
            self.audit.record("table_stats_error", **metadata, message=str(error))

    def _enforce_report(self) -> None:
        results = self.lake.read(QUALITY_REPORT).drop("checked_at").collect()
        for result in results:
            self.audit.record("quality_result", **result.asDict())
        enforce_gate(results)


class ResumePoint(NamedTuple):
    """The remaining layers and the as-of date of a failed or interrupted run."""

    layers: tuple[str, ...] = ()
    as_of: date | None = None


def find_resume_point(lake: Lake) -> ResumePoint:
    """Find where to resume: the first table that a failed run planned and no run has built since.

    That table's layer and all later layers remain. A killed run counts as failed at its last step.
    """
    events = read_events(lake.spark, lake.root)
    tables = list(LAYER_BY_TABLE)
    steps = summarize_steps(events)
    successes = summarize(
        steps.filter("status = 'success'"), "table_name", at="max(started_at)"
    )
    last_built_at = dict(successes.collect())
    run_starts = events.filter("event_type = 'pipeline_start'").selectExpr(
        "run_id", "run_name", "table_name IS NOT NULL AS alone", "message"
    )
    failures = summarize(
        steps.filter("status != 'success'").join(run_starts, "run_id"),
        "table_name",
        "run_name",
        "alone",
        at="max(started_at)",
        message="max_by(message, started_at)",
    )
    pending_layers, as_of = set(), None
    for failure in (
        failures.filter(col("table_name").isin(tables)).orderBy("at").collect()
    ):
        planned_layers = (
            LAYERS if failure.run_name == "full" else failure.run_name.split("+")
        )
        remaining = (
            [failure.table_name]
            if failure.alone
            else tables[tables.index(failure.table_name) :]
        )
        stale_layers = {
            LAYER_BY_TABLE[name]
            for name in remaining
            if last_built_at.get(name, failure.at) <= failure.at
        }
        if stale_layers := stale_layers.intersection(planned_layers):
            pending_layers |= stale_layers
            as_of = (
                date.fromisoformat(failure.message.removeprefix(_AS_OF_PREFIX))
                if failure.message
                else None
            )
    return (
        ResumePoint(LAYERS[min(map(LAYERS.index, pending_layers)) :], as_of)
        if pending_layers
        else ResumePoint()
    )
