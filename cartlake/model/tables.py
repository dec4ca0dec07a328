"""The shop's table schemas and foreign keys."""

from dataclasses import dataclass, replace
from enum import Enum, auto

from cartlake.model import feeds
from cartlake.model.fields import (
    ARRAY,
    BOOLEAN,
    ID,
    OBJECT,
    TEXT,
    TIMESTAMP,
    Field,
    exclude_fields,
)

VARIANTS = Field(
    "variants",
    ARRAY,
    members=(Field("size", TEXT), Field("color", TEXT), Field("sku", TEXT)),
)

RETURN_HEADER_FIELDS = tuple(
    replace(field, name="return_status") if field.name == "status" else field
    for field in exclude_fields(feeds.RETURNS.fields, "return_id")
)

# The first column of each table is its primary key. Only user_events has duplicate keys, from retried events.
TABLES: dict[str, tuple[Field, ...]] = {
    "shop_users": (
        *feeds.USERS.fields,
        Field(
            "addresses",
            ARRAY,
            members=exclude_fields(feeds.ADDRESSES.fields, "user_id"),
        ),
    ),
    "categories": feeds.CATEGORIES.fields,
    "products": feeds.PRODUCTS.fields,
    "product_catalog": (
        Field("product_id", ID, required=True),
        Field("category", TEXT),
        Field("attributes", TEXT),
        VARIANTS,
        Field("tags", "array<string>"),
    ),
    "user_sessions": feeds.SESSIONS.fields,
    "carts": feeds.CARTS.fields,
    "cart_items": feeds.CART_ITEMS.fields,
    "shop_orders": (
        *feeds.ORDERS.fields,
        Field(
            "payments", ARRAY, members=exclude_fields(feeds.PAYMENTS.fields, "order_id")
        ),
    ),
    "order_items": feeds.ORDER_ITEMS.fields,
    "return_items": (*feeds.RETURN_ITEMS.fields, *RETURN_HEADER_FIELDS),
    "user_events": (
        Field("event_id", ID, required=True),
        Field("user_id", ID),
        Field("event_type", TEXT),
        Field("event_time", TIMESTAMP),
        Field("session_id", TEXT),
        Field("device_type", TEXT),
        Field("product_id", ID),
        Field("payload", OBJECT, members=feeds.EVENT_PAYLOAD),
    ),
    "inbound_records": (
        Field("record_no", ID, required=True),
        Field("feed", TEXT, required=True),
        Field("received_at", TIMESTAMP, required=True),
        Field("raw_text", TEXT),
    ),
}

# Array columns that can also be read as tables, mapped to their parent tables.
ADDRESSES = "addresses"
NESTED_TABLE_PARENTS = {ADDRESSES: "shop_users", "payments": "shop_orders"}

# Columns updated by a product change.
PRODUCT_VALUE_COLUMNS = (
    "category_id",
    "product_name",
    "description",
    "base_price",
    "stock_quantity",
)

# The images table is optional.
IMAGES_TABLE = "product_images"
_IMAGE_FIELDS = (
    Field("image_id", ID, required=True),
    Field("product_id", ID, required=True),
    Field("image_url", TEXT, 500, required=True),
    Field("is_primary", BOOLEAN, default=False),
)


def get_fields(table: str) -> tuple[Field, ...]:
    """Return the fields of a table in `TABLES` or of the images table."""
    return _IMAGE_FIELDS if table == IMAGES_TABLE else TABLES[table]


def get_column_names(table: str) -> list[str]:
    """Return the table's column names in schema order."""
    return [field.name for field in get_fields(table)]


def get_primary_key(table: str) -> str:
    """Return the name of the table's primary key column."""
    return "address_id" if table == ADDRESSES else get_fields(table)[0].name


class OnDelete(Enum):
    """Referential action applied to child rows when their parent row is deleted."""

    BLOCK = auto()
    CASCADE = auto()
    UNLINK = auto()


@dataclass(frozen=True)
class ForeignKey:
    """A reference from `table.column` to the primary key of `parent`. `within` names the enclosing array, if any."""

    table: str
    column: str
    parent: str
    on_delete: OnDelete = OnDelete.BLOCK
    within: str | None = None


# Order matters: a foreign key that cascades into a table must precede the foreign keys that reference that table.
FOREIGN_KEYS = (
    ForeignKey("categories", "parent_category_id", "categories"),
    ForeignKey("products", "category_id", "categories"),
    ForeignKey(ADDRESSES, "user_id", "shop_users", OnDelete.CASCADE),
    ForeignKey("user_sessions", "user_id", "shop_users", OnDelete.CASCADE),
    ForeignKey(
        "user_sessions", "restored_from_session_id", "user_sessions", OnDelete.UNLINK
    ),
    ForeignKey("carts", "user_id", "shop_users"),
    ForeignKey("carts", "session_id", "user_sessions"),
    ForeignKey("cart_items", "cart_id", "carts", OnDelete.CASCADE),
    ForeignKey("cart_items", "product_id", "products"),
    ForeignKey("shop_orders", "user_id", "shop_users"),
    ForeignKey("shop_orders", "shipping_address_id", ADDRESSES),
    ForeignKey("shop_orders", "billing_address_id", ADDRESSES, within="payments"),
    ForeignKey("order_items", "order_id", "shop_orders", OnDelete.CASCADE),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("return_items", "order_id", "shop_orders"),
    ForeignKey("return_items", "user_id", "shop_users"),
    ForeignKey("return_items", "order_item_id", "order_items"),
    ForeignKey("return_items", "product_id", "products"),
)

# Additional child tables that a product delete cascades to.
PRODUCT_CHILD_FOREIGN_KEYS = (
    ForeignKey(IMAGES_TABLE, "product_id", "products", OnDelete.CASCADE),
    ForeignKey("product_catalog", "product_id", "products", OnDelete.CASCADE),
)
