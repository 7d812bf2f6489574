"""An order micro-batch shuffles its own text payload, and stored payloads only for tied rows."""

from shoplake.functions.dates import DEFAULT_AS_OF
from shoplake.silver.tables import refine
from shoplake.sources.schemas import CUSTOMERS, ORDERS
from shoplake.streaming.targets import SilverOrders
from tests.support import make_incompressible_rows, create_raw_df, get_stage_metrics


def test_non_broadcast_batches_avoid_unnecessary_payload_shuffle(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    empty_customers_df = refine(create_raw_df(spark, CUSTOMERS), CUSTOMERS)
    target = SilverOrders(str(tmp_path), empty_customers_df, DEFAULT_AS_OF)

    def measure_shuffle_bytes(batch_id: int, *rows: dict) -> int:
        batch_df = create_raw_df(spark, ORDERS, *rows)
        return sum(
            get_stage_metrics(
                spark, lambda: target.apply(batch_df, batch_id), "shuffleWriteBytes"
            )
        )

    assert (
        measure_shuffle_bytes(0, *make_incompressible_rows(ORDERS, "product_ids"))
        < 1_300_000
    )
    tied_rows = ({"order_id": str(i), "product_ids": "z"} for i in range(50))
    assert measure_shuffle_bytes(1, *tied_rows) < 200_000
    assert target.read().count() == 1000
    assert target.read().filter("product_ids = 'z'").count() == 50
