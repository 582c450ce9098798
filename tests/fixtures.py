"""Small hand-made tables with known answers. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kestrel import schemas

# (id, price, service_fee, last_review, neighbourhood_group, expected outcome)
LISTING_ROWS = [
    ("1", "$1,060 ", "$212 ", "5/21/2019", "Brooklyn", "loaded"),
    ("2", "$100", "$20", "2019-12-31", "brookln", "loaded"),
    ("3", "$50.01", "$10", "1/1/2020", "Brooklyn", "loaded"),
    ("3", "$50.01", "$10", "1/1/2020", "Brooklyn", "duplicate"),
    ("4", "$200", "$40", "6/1/2019", "manhatan", "loaded"),
    ("5", "$300", "$60", None, "Manhattan", "loaded"),
    ("6", "$80", "$16", "2/30/2020", "Queens", "loaded"),
    ("7", "$90", "$18", "3/1/2020", "Queens", "loaded"),
    ("8", None, "$5", "1/1/2019", "Bronx", "null_amount"),
    ("9", "$70", "N/A", "1/1/2019", None, "null_amount"),
    ("10", "$60", "$12", "1/1/2019", None, "null_location"),
    ("11", "$75", "$15", "1/1/2024", "Bronx", "future_date"),
    ("12", "$85", "$17", "12/31/2023", "Bronx", "loaded"),
    ("13", None, "$9", "7/4/2021", "Bronx", "null_amount"),
    ("13", "$95", "$19", "7/4/2021", "Bronx", "loaded"),
    ("14", "$40", "$8", "1/1/2025", "Queens", "future_date"),
    ("14", "$45", "$9", "1/1/2022", "Queens", "duplicate"),
]


def raw_listings(spark, rows=LISTING_ROWS):
    full = []
    for i, (lid, price, fee, review, region, _) in enumerate(rows):
        values = dict.fromkeys(schemas.RAW_LISTING_COLUMNS)
        values.update(
            id=lid, price=price, service_fee=fee, last_review=review, neighbourhood_group=region,
            host_id=f"{10_000_000_000 + i % 3}", name=f"made-up listing {i}",
        )
        full.append(tuple(values[c] for c in schemas.RAW_LISTING_COLUMNS))
    return spark.createDataFrame(full, schemas.RAW_LISTINGS)


def ts(*parts):
    return dt.datetime(*parts)


D = Decimal

CUSTOMERS = [("c1", "u1", "01151", "são paulo", "SP"), ("c2", "u2", "2000", "Rio ", "RJ"), ("c3", "u3", "3000", "BH", "MG")]

# (order_id, customer, status, purchased, [(order_item_id, price)])
ORDERS = [
    ("o1", "c1", "delivered", ts(2018, 1, 1), [(1, D("10.00")), (2, D("20.50"))]),
    ("o2", "c1", "delivered", ts(2017, 12, 31, 23, 59, 59), [(1, D("5.00"))]),
    ("o3", "c2", "delivered", ts(2018, 12, 31, 23, 59, 59), [(1, D("7.25")), (None, D("1.00"))]),
    ("o4", "c2", "delivered", ts(2019, 1, 1), [(1, D("9.00"))]),
    ("o5", "c1", "canceled", ts(2018, 6, 1), [(1, D("99.00"))]),
    ("o6", "c2", "delivered", None, [(1, D("3.00"))]),
    ("o-7", "c1", "delivered", ts(2018, 3, 1), [(1, None)]),
    ("o8", "c1", "delivered", ts(2018, 5, 1), []),
]


def shop_tables(spark):
    customers = spark.createDataFrame(CUSTOMERS, schemas.SHOP_CUSTOMERS)
    orders = spark.createDataFrame(
        [(o, c, s, t, None, None, None, None) for o, c, s, t, _ in ORDERS], schemas.SHOP_ORDERS
    )
    items = spark.createDataFrame(
        [(o, n, "p1", "s1", None, price, D("1.00")) for o, _, _, _, lines in ORDERS for n, price in lines],
        schemas.SHOP_ITEMS,
    )
    return customers, orders, items
