"""Declared table schemas and keys.

Shop extracts are typed from the start; scraped listings land as text and become the typed
``listings`` table after cleaning. Timestamps carry no time zone (TIMESTAMP_NTZ) and money is
``decimal(10,2)``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import types as T


def _s(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


STR = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)

SHOP_CUSTOMERS = _s(
    ("customer_id", STR),
    ("customer_unique_id", STR),
    ("customer_zip_code_prefix", STR),
    ("customer_city", STR),
    ("customer_state", STR),
)

SHOP_ORDERS = _s(
    ("order_id", STR),
    ("customer_id", STR),
    ("order_status", STR),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

SHOP_ITEMS = _s(
    ("order_id", STR),
    ("order_item_id", T.IntegerType()),
    ("product_id", STR),
    ("seller_id", STR),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

RAW_LISTING_COLUMNS = [
    "id",
    "name",
    "host_id",
    "neighbourhood_group",
    "neighbourhood",
    "lat",
    "long",
    "room_type",
    "price",
    "service_fee",
    "minimum_nights",
    "number_of_reviews",
    "last_review",
    "house_rules",
    "license",
]

RAW_LISTINGS = _s(*[(c, STR) for c in RAW_LISTING_COLUMNS])

LISTINGS = _s(
    ("id", T.LongType()),
    ("price", MONEY),
    ("service_fee", MONEY),
    ("last_review", T.DateType()),
    ("neighbourhood_group", STR),
)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and keys, and the most characters that its text columns may hold."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    lengths: Mapping[str, int] = field(default_factory=dict)


COMMERCE_TABLES = {
    "shop_customers": TableSpec(
        "shop_customers",
        SHOP_CUSTOMERS,
        ("customer_id",),
        lengths={
            "customer_id": 50,
            "customer_unique_id": 50,
            "customer_zip_code_prefix": 20,
            "customer_city": 100,
            "customer_state": 10,
        },
    ),
    "shop_orders": TableSpec(
        "shop_orders",
        SHOP_ORDERS,
        ("order_id",),
        (ForeignKey("customer_id", "shop_customers", "customer_id"),),
        {"order_id": 100, "customer_id": 50, "order_status": 20},
    ),
    "shop_items": TableSpec(
        "shop_items",
        SHOP_ITEMS,
        (),
        (ForeignKey("order_id", "shop_orders", "order_id"),),
        {"order_id": 100, "product_id": 50, "seller_id": 50},
    ),
}

LISTINGS_SPEC = TableSpec("listings", LISTINGS, ("id",), lengths={"neighbourhood_group": 50})
