"""The shop's business constants."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

# Default as-of timestamp for all jobs. Jobs never read the system clock, so reruns are deterministic.
AS_OF = datetime(2026, 3, 1, tzinfo=UTC)

# Pricing.
TAX_RATE = Decimal("0.08")
SHIPPING_FEES = {
    "standard": Decimal("5.99"),
    "mid_tier": Decimal("9.99"),
    "expedited": Decimal("14.99"),
    "overnight": Decimal("24.99"),
}
RESTOCKING_RATES = (Decimal("0"), Decimal("0.1"), Decimal("0.15"))

# A product with fewer units than this is low on stock.
LOW_STOCK_THRESHOLD = 5

# Expected days from the order date to shipment and to delivery, by shipping option.
DAYS_TO_SHIP = {"standard": 3, "mid_tier": 2, "expedited": 1, "overnight": 1}
DAYS_TO_DELIVER = {"standard": 10, "mid_tier": 7, "expedited": 5, "overnight": 3}

# Allowed values for enum columns.
DEVICES = ("tablet", "laptop", "mobile", "desktop")
ADDRESS_TYPES = ("shipping", "billing")
SESSION_STATUSES = ("active", "expired", "revoked")
ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")
SHIPPING_OPTIONS = tuple(SHIPPING_FEES)
PAYMENT_METHODS = ("credit_card", "debit_card", "bank_account", "paypal")
PAYMENT_STATUSES = ("pending", "approved", "declined", "refunded")
RETURN_STATUSES = (
    "initiated",
    "label_printed",
    "shipped_back",
    "received",
    "refunded",
    "exchanged",
)
REFUND_STATUSES = ("pending", "processed", "completed")

# SKU prefixes by category.
SKU_PREFIXES = {"electronics": "EL", "fashion": "FA", "home_decor": "HD"}
GENERIC_SKU_PREFIX = "GN"

# Cache key prefixes and TTLs.
SESSION_KEY_PREFIX = "session:user:"
INVENTORY_KEY_PREFIX = "inventory:"
RECENT_VIEWS_KEY_PREFIX = "recent_views:"
PAGE_VIEWS_KEY_PREFIX = "page_views:"
PRODUCT_KEY_PREFIX = "product:"
SESSION_TTL = timedelta(hours=24)
INVENTORY_TTL = timedelta(minutes=5)
RECENT_VIEWS_TTL = timedelta(days=7)
PRODUCT_TTL = timedelta(minutes=10)
