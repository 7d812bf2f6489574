"""The retailer's categorical values. For ordinal-encoded lists, the order determines the codes."""

SEGMENTS = ("bronze", "silver", "gold", "platinum")
GENDERS = ("M", "F", "Other")
CONTACT_CHANNELS = ("none", "sms", "email", "app")
LTV_TIERS = ("no_purchase", "low", "medium", "high", "top")
MARGIN_BUCKETS = ("low", "medium", "high")

ORDER_STATUSES = (
    "pending",
    "confirmed",
    "shipped",
    "delivered",
    "cancelled",
    "returned",
)
SOLD_STATUSES = ("confirmed", "shipped", "delivered")
PAYMENT_STATUSES = ("success", "failed", "refunded", "pending")
SHIPMENT_STATUSES = (
    "processing",
    "shipped",
    "in_transit",
    "delivered",
    "delayed",
    "lost",
)

CARRIERS = ("USPS", "FedEx", "UPS", "DHL", "Amazon Logistics")
WAREHOUSES = ("WH_EAST", "WH_WEST", "WH_CENTRAL", "WH_SOUTH")

EVENT_TYPES = (
    "page_view",
    "product_view",
    "add_to_cart",
    "remove_from_cart",
    "checkout_start",
    "purchase",
    "search",
    "wishlist_add",
)

UNKNOWN = "unknown"
