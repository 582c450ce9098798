"""Shop extracts with bad rows, written by hand for the test."""

import os

import pytest

from kestrel import schemas
from kestrel.jobs.tolerant_loading import load_sound_rows, rejected_rows
from kestrel.sources.tables import read_table

CUSTOMERS = '''customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01151,"são paulo, centro",SP
c2,u2,1151,"two
lines",RJ
c2,u3,1,later row of the same key,RJ
,u4,1,no key,RJ
c5,u5,1,short row
c6,u6,1,"",a state too long
'''
ORDERS = '''order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-01 10:00:00,,,,
o2,,created,,,,,
o3,c6,delivered,2018-01-01 10:00:00,,,,
o4,c1,delivered,yesterday,,,,
o1,nobody,delivered,,,,,
o5,nobody,delivered,,,,,
'''
ITEMS = '''order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,p,s,,10.00,1.00
o1,1,p,s,,10.00,1.00
,1,p,s,,10.00,
o3,1,p,s,,10.00,1.00
o1,one,p,s,,10.00,1.00
o4,1,p,s,,abc,1.00
'''


@pytest.fixture
def extracts(scratch):
    paths = {}
    for name, text in (("shop_customers", CUSTOMERS), ("shop_orders", ORDERS), ("shop_items", ITEMS)):
        paths[name] = os.path.join(scratch, f"{name}.csv")
        with open(paths[name], "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return paths


def test_bad_rows_are_kept_with_their_reason_and_take_those_that_refer_to_them(spark, scratch, extracts):
    out = f"{scratch}/out"
    found = sorted(map(tuple, load_sound_rows(spark, extracts, out, multi_line=True).collect()), key=str)
    assert found == sorted(
        [
            ("shop_customers", "c2", "bad_key"),
            ("shop_customers", None, "bad_key"),
            ("shop_customers", "c5", "unreadable"),
            ("shop_customers", "c6", "too_long"),
            ("shop_orders", "o3", "missing_parent"),
            ("shop_orders", "o4", "unreadable"),
            ("shop_orders", "o1", "bad_key"),
            ("shop_orders", "o5", "missing_parent"),
            ("shop_items", "o3", "missing_parent"),
            ("shop_items", "o1", "unreadable"),
            ("shop_items", "o4", "unreadable"),
        ],
        key=str,
    )
    customers = read_table(spark, f"{out}/shop_customers", schemas.SHOP_CUSTOMERS).collect()
    assert sorted((r.customer_id, r.customer_city) for r in customers) == [("c1", "são paulo, centro"), ("c2", "two\nlines")]
    assert sorted(r.order_id for r in read_table(spark, f"{out}/shop_orders").collect()) == ["o1", "o2"]
    assert [r.order_id for r in read_table(spark, f"{out}/shop_items").orderBy("order_id").collect()] == [None, "o1", "o1"]
    rejects = {r.order_id: r for r in read_table(spark, f"{out}/shop_orders_rejects").collect()}
    assert rejects["o4"].order_purchase_timestamp == "yesterday"
    short = read_table(spark, f"{out}/shop_customers_rejects").where("outcome = 'unreadable'").first()
    assert short.unreadable == "c5,u5,1,short row"


def test_loading_again_gives_the_same_and_a_failed_load_keeps_the_earlier_tables(spark, scratch, extracts):
    out = f"{scratch}/out"
    first = sorted(map(str, load_sound_rows(spark, extracts, out, multi_line=True).collect()))
    assert sorted(map(str, load_sound_rows(spark, extracts, out, multi_line=True).collect())) == first
    before = read_table(spark, f"{out}/shop_customers").inputFiles()
    with pytest.raises(Exception):
        load_sound_rows(spark, extracts | {"shop_items": f"{scratch}/missing.csv"}, out)
    assert read_table(spark, f"{out}/shop_customers").inputFiles() == before


def test_rejected_rows_read_landed_rows_once_and_once_more_for_first_rows(spark):
    # made-up rows: a key that comes three times, its first row faulty and its second without a customer that is loaded
    rows = [(0, "o1", "c1", "too_long"), (1, "o1", "nobody", None), (2, "o1", "c1", None), (3, "o2", None, None), (4, None, "nobody", "bad_key"), (5, "o3", "nobody", None)]
    landed = spark.createDataFrame(rows, "row_uid long, order_id string, customer_id string, outcome string")
    customers = spark.createDataFrame([("c1",), ("c2",)], "customer_id string")
    orders, items = (schemas.COMMERCE_TABLES[name] for name in ("shop_orders", "shop_items"))
    found = rejected_rows(landed, orders, {"shop_customers": customers})
    assert {(r.row_uid, r.outcome) for r in found.collect()} == {(0, "too_long"), (1, "missing_parent"), (2, "bad_key"), (4, "bad_key"), (5, "missing_parent")}
    assert found.columns == ["row_uid", "order_id", "customer_id", "outcome"]
    scans = lambda df: df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    assert scans(found) == 3
    assert scans(rejected_rows(landed, items, {"shop_orders": landed.select("order_id").distinct()})) == 2
