"""Orders and lines that arrive in any order, over several runs of one query."""

import random

import pytest

from kestrel import schemas
from kestrel.plans import commerce as cp
from kestrel.streaming.sources import file_stream
from kestrel.streaming.two_streams import start_orders_and_lines
from tests.compare import rows
from tests.conftest import scale_dir
from tests.test_streaming import feed, run, split_into_files


def consume(spark, customers, scratch, **options):
    orders = file_stream(spark, f"{scratch}/orders", schemas.SHOP_ORDERS, max_files_per_trigger=2)
    lines = file_stream(spark, f"{scratch}/lines", schemas.SHOP_ITEMS, max_files_per_trigger=1)
    run(start_orders_and_lines(customers, orders, lines, f"{scratch}/out", f"{scratch}/checkpoint", **options))


@pytest.mark.parametrize("arrivals", [[(0, 2), (1, 3), (3, 3)], [(3, 0), (3, 1), (3, 3)]])
def test_order_of_arrival_changes_nothing(spark, scratch, arrivals):
    """Each step gives how many of three parts of the orders and of the lines have come when the query restarts."""
    data = scale_dir("sf0.001")
    customers, orders, items = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("shop_customers", "shop_orders", "shop_items"))
    order_parts, line_parts = split_into_files(orders, f"{scratch}/o", 3), split_into_files(items, f"{scratch}/l", 3)
    random.Random(len(arrivals)).shuffle(line_parts)
    for some_orders, some_lines in arrivals:
        feed(order_parts, f"{scratch}/orders", some_orders)
        feed(line_parts, f"{scratch}/lines", some_lines)
        consume(spark, customers, scratch)
    want = rows(map(tuple, cp.order_lines(customers, orders, items).collect()))
    assert rows(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == want


def test_rows_are_forgotten_when_their_time_is_over(spark, scratch):
    """Made-up orders: the line of the first one comes after a later order has moved time on."""
    customers = spark.createDataFrame([("c", "u", "1", "x", "SP")], schemas.SHOP_CUSTOMERS)
    order = lambda i, day: spark.sql(f"SELECT '{i}' order_id, 'c' customer_id, 'created' order_status, {day} order_purchase_timestamp")
    line = lambda i, day: spark.sql(f"SELECT '{i}' order_id, 1 order_item_id, {day} shipping_limit_date")
    day = "TIMESTAMP_NTZ'2018-{} 00:00:00'".format
    steps = [
        (order("old", day("01-01")), line("none", day("01-02"))),
        (order("new", day("06-01")), line("new", day("06-02"))),
        (order("untimed", "CAST(NULL AS TIMESTAMP_NTZ)"), line("none", day("06-03"))),
        (order("last", day("06-03")), line("old", day("01-02")).unionAll(line("last", day("06-03"))).unionAll(line("untimed", "CAST(NULL AS TIMESTAMP_NTZ)"))),
    ]
    for orders, lines in steps:
        orders.coalesce(1).write.mode("append").parquet(f"{scratch}/orders")
        lines.coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        consume(spark, customers, scratch, wait="30 days")
    assert sorted(r.order_id for r in spark.read.parquet(f"{scratch}/out").collect()) == ["last", "new", "untimed"]
