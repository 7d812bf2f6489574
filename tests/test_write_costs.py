"""Writing a table evaluates its input DataFrame only once."""

import pytest

from shoplake.sources.lake import Lake
from tests.support import get_stage_metrics


@pytest.mark.parametrize(
    ("table", "record"),
    [("orders_enriched", "order"), ("clickstream_sessions", "event")],
)
def test_table_with_date_column_is_written_in_single_pass(
    spark, tmp_path, table, record
):
    date_expr = "date_add(DATE'2024-01-01', int(id % 300))"
    df = spark.range(1000).selectExpr(
        f"string(id) AS {record}_id", f"{date_expr} AS {record}_date"
    )
    lake = Lake(spark, str(tmp_path))
    assert (
        sum(get_stage_metrics(spark, lambda: lake.write(table, df), "inputRecords"))
        == 1000
    )
    assert lake.read(table).columns == df.columns and lake.count(table) == 1000
