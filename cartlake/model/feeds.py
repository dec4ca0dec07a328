"""Schemas and constraints for the shop's incoming file and message feeds."""

from dataclasses import dataclass

from cartlake.model import business
from cartlake.model.fields import (
    ARRAY,
    ARRIVAL_TIME,
    DATE,
    BOOLEAN,
    ID,
    INT,
    MONEY,
    OBJECT,
    RATE,
    TEXT,
    TIMESTAMP,
    Field,
)


@dataclass(frozen=True)
class Feed:
    """Schema of an input feed. The format is CSV if the name ends in `.csv`, otherwise JSON.

    The first field of a `keyed` feed is its primary key. With `strict_nulls`, a JSON null is treated as a type
    mismatch rather than a missing value.
    """

    name: str
    fields: tuple[Field, ...]
    keyed: bool = True
    strict_nulls: bool = False

    @property
    def is_csv(self) -> bool:
        return self.name.endswith(".csv")

    @property
    def table_name(self) -> str:
        return self.name.partition(".")[0]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


_CREATED_AT = Field("created_at", TIMESTAMP, default=ARRIVAL_TIME)
_UPDATED_AT = Field("updated_at", TIMESTAMP, default=ARRIVAL_TIME)
_DEVICE_TYPE = Field("device_type", TEXT, allowed=business.DEVICES)
_QUANTITY = Field("quantity", INT, required=True, positive=True)
_ORDER_DATE = Field("order_date", TIMESTAMP, default=ARRIVAL_TIME)
_ORDER_STATUS = Field(
    "status", TEXT, allowed=business.ORDER_STATUSES, default="pending"
)

USERS = Feed(
    "users.csv",
    (
        Field("user_id", ID, required=True),
        Field("username", TEXT, 50, required=True, unique=True),
        Field("email", TEXT, 100, required=True, unique=True),
        Field("password_hash", TEXT, 255, required=True),
        Field("first_name", TEXT, 50),
        Field("last_name", TEXT, 50),
        Field("phone", TEXT, 20),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

ADDRESSES = Feed(
    "addresses.csv",
    (
        Field("address_id", ID, required=True),
        Field("user_id", ID, required=True),
        Field("address_type", TEXT, allowed=business.ADDRESS_TYPES),
        Field("street", TEXT, 255),
        Field("city", TEXT, 100),
        Field("state", TEXT, 100),
        Field("zip_code", TEXT, 20),
        Field("country", TEXT, 100, default="US"),
        Field("is_default", BOOLEAN, default=False),
    ),
)

CATEGORIES = Feed(
    "categories.csv",
    (
        Field("category_id", ID, required=True),
        Field("category_name", TEXT, 100, required=True, unique=True),
        Field("parent_category_id", ID),
        Field("description", TEXT),
    ),
)

PRODUCTS = Feed(
    "products.csv",
    (
        Field("product_id", ID, required=True),
        Field("category_id", ID),
        Field("product_name", TEXT, 255, required=True),
        Field("description", TEXT),
        Field("base_price", MONEY, required=True),
        Field("stock_quantity", INT, required=True, default=0),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

SESSIONS = Feed(
    "sessions.csv",
    (
        Field("session_id", TEXT, 64, required=True),
        Field("user_id", ID, required=True),
        _DEVICE_TYPE,
        Field("status", TEXT, required=True, allowed=business.SESSION_STATUSES),
        Field("restored_from_session_id", TEXT, 64),
        _CREATED_AT,
        Field("last_active_at", TIMESTAMP, default=ARRIVAL_TIME),
        Field("expires_at", TIMESTAMP, required=True),
        Field("ended_at", TIMESTAMP),
    ),
)

CARTS = Feed(
    "carts.csv",
    (
        Field("cart_id", ID, required=True),
        Field("user_id", ID),
        Field("session_id", TEXT, 255),
        _DEVICE_TYPE,
        _CREATED_AT,
        _UPDATED_AT,
        Field("is_active", BOOLEAN, default=True),
        Field("converted_to_order", BOOLEAN, default=False),
        Field("converted_at", TIMESTAMP),
    ),
)

CART_ITEMS = Feed(
    "cart_items.csv",
    (
        Field("cart_item_id", ID, required=True),
        Field("cart_id", ID, required=True),
        Field("product_id", ID, required=True),
        Field("quantity", INT, required=True, positive=True, default=1),
        Field("added_at", TIMESTAMP, default=ARRIVAL_TIME),
    ),
)

ORDERS = Feed(
    "orders.csv",
    (
        Field("order_id", ID, required=True),
        Field("user_id", ID),
        _ORDER_DATE,
        _ORDER_STATUS,
        Field("total_amount", MONEY),
        Field("tax_amount", MONEY, default=0),
        Field("shipping_fee", MONEY, default=0),
        Field("shipping_option", TEXT, allowed=business.SHIPPING_OPTIONS),
        Field("shipping_address_id", ID),
        Field("expected_shipping_date", DATE),
        Field("expected_delivery_date", DATE),
    ),
)

ORDER_ITEMS = Feed(
    "order_items.csv",
    (
        Field("order_item_id", ID, required=True),
        Field("order_id", ID, required=True),
        Field("product_id", ID),
        Field("product_name", TEXT, 255),
        Field("unit_price", MONEY),
        _QUANTITY,
        Field("subtotal", MONEY),
    ),
)

PAYMENTS = Feed(
    "payments.csv",
    (
        Field("payment_id", ID, required=True),
        Field("order_id", ID),
        Field("payment_method", TEXT, allowed=business.PAYMENT_METHODS),
        Field(
            "payment_status", TEXT, allowed=business.PAYMENT_STATUSES, default="pending"
        ),
        Field("amount", MONEY, required=True),
        Field("transaction_date", TIMESTAMP, default=ARRIVAL_TIME),
        Field("card_last_four", TEXT, 4),
        Field("billing_address_id", ID),
    ),
)

RETURNS = Feed(
    "returns.csv",
    (
        Field("return_id", ID, required=True),
        Field("order_id", ID),
        Field("user_id", ID),
        Field("return_date", TIMESTAMP, default=ARRIVAL_TIME),
        Field("status", TEXT, allowed=business.RETURN_STATUSES, default="initiated"),
        Field("reason", TEXT),
    ),
)

RETURN_ITEMS = Feed(
    "return_items.csv",
    (
        Field("return_item_id", ID, required=True),
        Field("return_id", ID, required=True),
        Field("order_item_id", ID),
        Field("product_id", ID),
        _QUANTITY,
        Field("refund_amount", MONEY),
        Field("restocking_fee", MONEY, default=0),
        Field(
            "refund_status", TEXT, allowed=business.REFUND_STATUSES, default="pending"
        ),
    ),
)

CATALOG_DOCUMENTS = Feed(
    "product_catalog.json",
    (
        Field("product_id", ID, required=True),
        Field("category", TEXT, required=True),
        Field("attributes", OBJECT, required=True),
        Field("variants", ARRAY),
        Field("tags", ARRAY),
    ),
    strict_nulls=True,
)

EVENT_PAYLOAD = (
    Field("category", TEXT),
    Field("time_spent_seconds", INT),
    Field("page_url", TEXT),
    Field("search_term", TEXT),
    Field("results_count", INT),
    Field("element", TEXT),
)

EVENT_DOCUMENTS = Feed(
    "user_events.json",
    (
        Field("user_id", ID),
        Field("event_type", TEXT),
        Field("timestamp", TIMESTAMP),
        Field("session_id", TEXT),
        Field("device_type", TEXT),
        Field("data", OBJECT, members=(Field("product_id", ID), *EVENT_PAYLOAD)),
    ),
    keyed=False,
)

ORDER_REQUESTS = Feed(
    "order_requests",
    (
        Field("request_id", ID, required=True),
        Field("user_id", ID, required=True),
        _ORDER_DATE,
        _ORDER_STATUS,
        Field(
            "shipping_option", TEXT, required=True, allowed=business.SHIPPING_OPTIONS
        ),
        Field("payment_method", TEXT, required=True, allowed=business.PAYMENT_METHODS),
        Field("card_last_four", TEXT, 4),
        Field("billing_address_id", ID),
        Field(
            "lines",
            ARRAY,
            required=True,
            members=(Field("product_id", ID, required=True), _QUANTITY),
        ),
    ),
)

RETURN_REQUESTS = Feed(
    "return_requests",
    (
        Field("request_id", ID, required=True),
        Field("order_item_id", ID, required=True),
        Field("fee_rate", RATE, required=True, allowed=business.RESTOCKING_RATES),
        Field("reason", TEXT),
    ),
)

PRODUCT_CHANGES = Feed(
    "product_changes",
    (
        Field("change_id", ID, required=True),
        Field("changed_at", TIMESTAMP, required=True),
        *PRODUCTS.fields[:6],
    ),
)

INVENTORY_COUNTERS = Feed(
    "inventory_counters",
    (Field("product_id", ID, required=True), Field("counter", INT, required=True)),
    keyed=False,
)

CSV_FEEDS = (
    USERS,
    ADDRESSES,
    CATEGORIES,
    PRODUCTS,
    SESSIONS,
    CARTS,
    CART_ITEMS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    RETURNS,
    RETURN_ITEMS,
)
DOCUMENT_FEEDS = (CATALOG_DOCUMENTS, EVENT_DOCUMENTS)
MESSAGE_FEEDS = (ORDER_REQUESTS, RETURN_REQUESTS, PRODUCT_CHANGES, INVENTORY_COUNTERS)
