"""Schemas of the seven raw feeds: their columns in file order and the types they are cast to."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A raw feed. All fields arrive as strings; the first one is the record ID.

    ``layout`` lists the columns, using ``name:type`` for those cast to another type.
    """

    name: str
    layout: str
    partition_column: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in file order."""
        return [field.partition(":")[0] for field in self.layout.split()]

    @property
    def key(self) -> str:
        """The name of the record ID column."""
        return self.columns[0]

    @property
    def has_versions(self) -> bool:
        """Whether records change over time. If not, rows with the same ID are duplicates."""
        return "updated_at" in self.columns

    @property
    def typed_columns(self) -> dict[str, str]:
        """The target type of each non-string column."""
        return dict(field.split(":") for field in self.layout.split() if ":" in field)

    def text_schema(self, *extra_columns: str) -> str:
        """Return the feed's all-string schema as DDL."""
        return ", ".join(
            f"{column} string" for column in (*self.columns, *extra_columns)
        )


CUSTOMERS = Feed(
    "customers",
    """customer_id first_name last_name email phone city state zip_code country signup_date:date
    segment age:int gender preferred_channel is_churned:boolean churn_date:date
    created_at:timestamp updated_at:timestamp""",
    partition_column="country",
)
PRODUCTS = Feed(
    "products",
    """product_id product_name category sub_category brand sku unit_cost:double unit_price:double
    margin_pct:double weight_kg:double is_active:boolean launch_date:date supplier_id
    created_at:timestamp updated_at:timestamp""",
    partition_column="category",
)
ORDERS = Feed(
    "orders",
    """order_id customer_id order_date:date order_timestamp:timestamp status channel num_items:int
    product_ids subtotal:double discount_amount:double tax_amount:double total_amount:double
    currency promo_code is_anomaly:boolean created_at:timestamp updated_at:timestamp""",
)
PAYMENTS = Feed(
    "payments",
    """payment_id order_id customer_id payment_method payment_status amount:double currency gateway
    transaction_id failure_reason paid_at:timestamp created_at:timestamp updated_at:timestamp""",
)
INVENTORY = Feed(
    "inventory",
    """inventory_id product_id warehouse_id quantity_on_hand:int quantity_reserved:int
    reorder_point:int reorder_quantity:int unit_cost:double last_restocked:date
    created_at:timestamp updated_at:timestamp""",
    partition_column="warehouse_id",
)
CLICKSTREAM = Feed(
    "clickstream",
    """event_id session_id customer_id product_id event_type page_url referrer device_type browser
    session_duration_s:int event_timestamp:timestamp created_at:timestamp""",
)
SHIPMENTS = Feed(
    "shipments",
    """shipment_id order_id customer_id carrier tracking_number status origin_warehouse
    destination_zip shipped_at:timestamp estimated_delivery:date actual_delivery:date
    is_delayed:boolean delay_days:int weight_kg:double shipping_cost:double
    created_at:timestamp updated_at:timestamp""",
)

FEEDS = {
    feed.name: feed
    for feed in (
        CUSTOMERS,
        PRODUCTS,
        ORDERS,
        PAYMENTS,
        INVENTORY,
        CLICKSTREAM,
        SHIPMENTS,
    )
}

# The audit columns that bronze adds to every row, and the subset propagated to silver.
AUDIT_COLUMNS = (
    "_source_table",
    "_source_file",
    "_batch_id",
    "_ingested_at",
    "_ingestion_date",
)
LINEAGE_COLUMNS = ("_batch_id", "_ingested_at")
