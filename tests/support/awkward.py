"""Small random dataset of edge cases that satisfies only the table constraints.

All users and malformed records are synthetic.
"""

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from cartlake.model import business
from tests.support.tables import parse_utc, make_raw_records

TEXTS = [
    *("", " ", "plain", ' padded, "quoted" ', "two\nlines", "cr\r\nlf"),
    *("back\\slash\\", "Ünï 🎁", "#note", '"', "null"),
]

# Generated timestamps cluster around the jobs' cutoff dates to exercise boundary conditions.
_CUTOFFS = [
    parse_utc(day)
    for day in ("2025-01-01", "2025-03-01", "2025-09-01", "2026-01-30", "2026-02-01")
]
_RECENT_DAYS = [
    parse_utc(f"2026-02-{day:02}") for day in (6, 8, 15, 22, 26, 27, 28)
] + [parse_utc("2026-03-01"), parse_utc("2026-03-02")]
_BOUNDARY_OFFSETS = [
    timedelta(),
    timedelta(),
    timedelta(microseconds=-1),
    timedelta(microseconds=1),
]
_HOURS = [0, 0, 0, 0, 6, 12, 18, 22]
_AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "0.06", "5.99", "10.30", "19.99", "-4.10", "99999999.99")
]
_ATTRIBUTES = [
    None,
    "",
    "{}",
    "[1]",
    '"text"',
    '{"material": "wool"} trailing',
    '{"material": "wool"',
    ' {"material": "boucl\\u00e9", "size": 42, "color": null} ',
    '{"Material": "silk", "size": "L", "a.b": 1.50, "": [], "dimensions": {"height": "3 cm"}, "on": true}',
    '{"material": ["a"], "color": "", "weight": 1e3}',
]


class _RandomValueGenerator(Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def pick(self, *values):
        return self.maybe(self.choice(values))

    def key(self, row_count: int) -> int:
        """Return a skewed key: about a third are 1, and some exceed `row_count` and so match no row."""
        return 1 if self.random() < 1 / 3 else self.randint(1, row_count + 2)

    def time(self):
        day = self.choice(_RECENT_DAYS if self.random() < 0.7 else _CUTOFFS)
        return (
            day + timedelta(hours=self.choice(_HOURS)) + self.choice(_BOUNDARY_OFFSETS)
        )

    def some(self, make_element) -> list | None:
        return self.maybe(
            [self.maybe(make_element()) for _ in range(self.randint(0, 3))]
        )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomValueGenerator(seed)
    tables = (
        _make_user_tables(rng) | _make_product_tables(rng) | _make_order_tables(rng)
    )
    tables |= {
        "user_events": _make_events(rng),
        "inbound_records": _make_inbound_records(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_user_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    def make_address() -> dict:
        return {
            "address_id": rng.maybe(rng.randint(1, 60)),
            "address_type": rng.pick("shipping", "billing", "Shipping"),
            "street": rng.pick(*TEXTS),
            "is_default": rng.pick(True, False),
        }

    users = [
        {
            "user_id": n,
            "username": f"Shopper{n}",
            "email": f"shopper{n}@example.com",
            "password_hash": "made-up",
            "first_name": rng.pick(*TEXTS),
            "created_at": rng.maybe(rng.time()),
            "addresses": rng.some(make_address),
        }
        for n in range(1, 31)
    ]
    sessions = [
        {
            "session_id": f"s{n}",
            "user_id": rng.key(30),
            "device_type": rng.pick(*business.DEVICES, "Mobile"),
            "status": rng.choice([*business.SESSION_STATUSES, "Active"]),
            "restored_from_session_id": rng.pick(
                f"s{n - 1}", f"s{n - 1}", f"s{rng.key(80)}", f"S{n}", f"s{n}"
            ),
            "created_at": rng.maybe(rng.time()),
            "last_active_at": rng.maybe(
                rng.choice(_CUTOFFS[:4]) + rng.choice(_BOUNDARY_OFFSETS)
            ),
            "expires_at": rng.choice([rng.time(), rng.choice(_CUTOFFS)]),
        }
        for n in range(1, 81)
    ]
    return {"shop_users": users, "user_sessions": sessions}


def _make_product_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    def make_variant() -> dict:
        size = rng.pick("L", "l", "XL")
        color = rng.pick("blue", "aqua-blue", "Blue", "blue ", "🎁é", "")
        return {"size": size, "color": color, "sku": rng.pick("a", "", "b,c")}

    category_names = [
        "electronics",
        "fashion",
        "Fashion",
        "fashion ",
        "home_decor",
        "unknown",
        "electronics",
        "loop",
        "self",
    ]
    parent_ids = [None, 1, 2, 3, 99, 8, 6, 6, 9]
    products = [
        {
            "product_id": n,
            "category_id": rng.maybe(rng.choice([2, rng.key(9)])),
            "product_name": rng.choice(
                ["Headphone", "Big Headphones", "headphone", *TEXTS[1:5]]
            ),
            "description": rng.pick(*TEXTS),
            "base_price": rng.choice(_AMOUNTS),
            "stock_quantity": rng.choice([-3, 0, 4, 5, 2**31 - 1]),
            "created_at": rng.maybe(rng.time()),
            "updated_at": rng.maybe(rng.time()),
        }
        for n in range(1, 25)
    ]
    catalog = [
        {
            "product_id": n,
            "category": rng.pick(
                "fashion", "fashion", "fashion", "Fashion", "electronics"
            ),
            "attributes": _ATTRIBUTES[n % len(_ATTRIBUTES)],
            "variants": rng.some(make_variant),
            "tags": rng.some(lambda: rng.choice(TEXTS)),
        }
        for n in range(3, 28)
    ]
    categories = [
        {"category_id": n, "category_name": name, "parent_category_id": parent_id}
        for n, (name, parent_id) in enumerate(zip(category_names, parent_ids), 1)
    ]
    return {"categories": categories, "products": products, "product_catalog": catalog}


def _make_order_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    def make_payment() -> dict:
        return {
            "payment_id": rng.randint(1, 999),
            "payment_method": rng.pick(*business.PAYMENT_METHODS),
            "payment_status": rng.pick("approved", "approved", "declined", "Approved"),
            "amount": rng.pick(*_AMOUNTS),
            "card_last_four": rng.pick("0012", ""),
            "billing_address_id": rng.maybe(rng.key(60)),
        }

    carts = [
        {
            "cart_id": n,
            "user_id": rng.maybe(rng.key(14)),
            "session_id": rng.maybe(f"s{rng.key(80)}"),
            "device_type": rng.pick(*business.DEVICES),
            "created_at": rng.maybe(rng.time()),
            "is_active": rng.pick(True, False),
            "converted_to_order": rng.pick(True, False, False),
        }
        for n in range(1, 51)
    ]
    cart_items = [
        {
            "cart_item_id": n,
            "cart_id": rng.key(50),
            "product_id": rng.key(24),
            "quantity": rng.choice([1, 2, 0, -1, 999]),
        }
        for n in range(1, 161)
    ]
    orders = [
        {
            "order_id": n,
            "user_id": rng.pick(rng.key(14), rng.key(14), rng.key(14), 77),
            "order_date": rng.maybe(rng.time()),
            "status": rng.pick(
                "delivered", "delivered", "pending", "cancelled", "Cancelled"
            ),
            **{
                name: rng.pick(*_AMOUNTS)
                for name in ("total_amount", "tax_amount", "shipping_fee")
            },
            "shipping_option": rng.pick(*business.SHIPPING_OPTIONS, "drone"),
            "shipping_address_id": rng.maybe(rng.key(60)),
            "expected_delivery_date": rng.maybe(rng.time().date()),
            "payments": rng.some(make_payment),
        }
        for n in range(1, 61)
    ]
    order_items = [
        {
            "order_item_id": n,
            "order_id": rng.key(60),
            "product_id": rng.maybe(rng.key(rng.choice([4, 24]))),
            "product_name": rng.pick(*TEXTS),
            "unit_price": rng.pick(*_AMOUNTS),
            "quantity": rng.choice([1, 1, 3, 0, -2]),
            "subtotal": rng.pick(*_AMOUNTS),
        }
        for n in range(1, 601)
    ]
    return_items = [
        {
            "return_item_id": n,
            "return_id": rng.key(15),
            "order_item_id": rng.maybe(rng.key(60)),
            "product_id": rng.maybe(rng.key(24)),
            "quantity": rng.choice([1, 2, -1]),
            "refund_amount": rng.pick(*_AMOUNTS),
            "order_id": rng.maybe(rng.key(60)),
            "user_id": rng.maybe(rng.key(20)),
            "return_date": rng.maybe(rng.time()),
            "reason": rng.pick(*TEXTS),
        }
        for n in range(1, 31)
    ]
    return {
        "carts": carts,
        "cart_items": cart_items,
        "shop_orders": orders,
        "order_items": order_items,
        "return_items": return_items,
    }


def _make_events(rng: _RandomValueGenerator) -> list[dict]:
    event_types = [
        *["page_view"] * 4,
        *["add_to_cart", "search"] * 2,
        "remove_from_cart",
        "click",
        "Page_View",
    ]
    events = [
        {
            "event_id": n,
            "user_id": rng.maybe(rng.key(rng.choice([6, 40]))),
            "event_type": rng.pick(*event_types),
            "event_time": rng.maybe(rng.time()),
            "session_id": rng.maybe(f"s{rng.key(80)}"),
            "device_type": rng.pick(*business.DEVICES, "fridge", None),
            "product_id": rng.maybe(rng.key(24)),
            "payload": rng.maybe(
                {
                    "category": rng.pick("fashion", "Fashion", "～", "🎁"),
                    "time_spent_seconds": rng.pick(-1, 0, 7, 30, 2**31 - 1),
                    "search_term": rng.pick(
                        "lamp", " Lamp ", "\tlamp", "", "  ", "café", "café", "CAFÉ"
                    ),
                    "results_count": rng.pick(0, 3),
                    "element": rng.pick(*TEXTS),
                }
            ),
        }
        for n in range(1, 901)
    ]
    return events + rng.choices(events, k=100) + [events[0]] * 200


def _make_inbound_records(rng: _RandomValueGenerator) -> list[dict]:
    def message(**fields) -> str | None:
        for name in list(fields):
            if rng.random() < 0.03:
                del fields[name]
            elif rng.random() < 0.03:
                fields[name] = rng.choice([None, "7", 1.0, [], True])
        json_text = json.dumps(fields)
        return (
            json_text
            if rng.random() < 0.93
            else rng.choice(
                [None, "", json_text[:-3], json_text + "}", f"[{json_text}]"]
            )
        )

    def generate_order_request() -> str | None:
        return message(
            request_id=rng.key(90),
            user_id=rng.key(30),
            order_date=rng.choice(
                [
                    None,
                    "2026-02-28T23:30:00.25-02:00",
                    "2026-02-28T10:00:00",
                    "2026-02-28T10:00:00Z",
                ]
            ),
            status=rng.pick(*business.ORDER_STATUSES),
            shipping_option=rng.choice(business.SHIPPING_OPTIONS),
            payment_method=rng.choice(business.PAYMENT_METHODS),
            card_last_four=rng.pick("0012", "🎁🎁🎁🎁"),
            billing_address_id=rng.pick(5, None),
            lines=[
                {"product_id": rng.key(24), "quantity": rng.randint(0, 20)}
                for _ in range(rng.randint(0, 5))
            ],
        )

    def generate_product_change() -> str | None:
        return message(
            change_id=rng.key(40),
            changed_at=rng.time().strftime("%Y-%m-%dT%H:%M:%S.%f"),
            product_id=rng.key(32),
            category_id=rng.maybe(rng.key(9)),
            product_name=rng.choice(TEXTS),
            description=rng.pick(*TEXTS),
            base_price=rng.choice([5, 5.99, 10.3, 19.99, 0.125]),
            stock_quantity=rng.choice([0, 4, 5, -3, 2**31]),
        )

    def generate_return_request() -> str | None:
        fee_rates = [0, 0.1, 0.15, 0.101]
        return message(
            request_id=rng.key(90),
            order_item_id=rng.key(600),
            fee_rate=rng.choice(fee_rates),
        )

    def generate_catalog_document() -> str | None:
        return message(
            product_id=rng.key(90), category="x", attributes={}, variants=[], tags=[]
        )

    generators_by_feed = {
        "order_requests": generate_order_request,
        "product_changes": generate_product_change,
        "return_requests": generate_return_request,
        "inventory_counters": lambda: message(
            product_id=rng.key(26), counter=rng.choice([0, 4, 5, -(2**31)])
        ),
        "product_catalog.json": generate_catalog_document,
    }
    return [
        record
        for index, (feed, generate_message) in enumerate(generators_by_feed.items())
        for record in make_raw_records(
            feed, [generate_message() for _ in range(120)], first_no=1000 * index
        )
    ]
