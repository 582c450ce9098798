"""Revenue reports and amplification on a hand-made shop with known answers."""

from decimal import Decimal as D

from kestrel import schemas
from kestrel.operators.amplify import amplify, restore_originals
from kestrel.plans import commerce as plan
from tests.fixtures import shop_tables


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_revenue_by_state_year(spark):
    got = [tuple(r) for r in plan.revenue_by_state_year(*shop_tables(spark)).collect()]
    assert got == [
        ("SP", 2018, 3, D("30.50")),
        ("RJ", 2019, 1, D("9.00")),
        ("RJ", 2018, 1, D("8.25")),
        ("SP", 2017, 1, D("5.00")),
        ("RJ", None, 1, D("3.00")),
    ]


def test_revenue_for_period(spark):
    got = [tuple(r) for r in plan.revenue_for_period(*shop_tables(spark)).collect()]
    assert got == [("SP", 2018, 3, D("30.50")), ("RJ", 2018, 1, D("8.25"))]


def test_period_equals_year_rows(spark):
    tables = shop_tables(spark)
    by_year = {r for r in as_set(plan.revenue_by_state_year(*tables)) if r[1] == 2018}
    assert as_set(plan.revenue_for_period(*tables)) == by_year


def test_amplify_keeps_keys_and_grows_sixfold(spark):
    customers, orders, items = shop_tables(spark)
    big_orders = amplify(orders, "order_id", schemas.ORDER_TIMESTAMPS)
    big_items = amplify(items, "order_id", ["shipping_limit_date"])
    assert big_orders.count() == 43 and big_items.count() == 49
    assert big_orders.select("order_id").distinct().count() == 43
    assert big_items.join(big_orders, "order_id", "left_anti").count() == 0
    got = as_set(plan.revenue_for_period(customers, big_orders, big_items))
    assert got == {("SP", 2018, 18, D("208.00")), ("RJ", 2018, 1, D("8.25"))}
    assert as_set(restore_originals(big_orders, "order_id")) == as_set(orders.filter("order_id NOT LIKE '%-%'"))


def test_amplify_never_copies_a_copy(spark):
    _, orders, _ = shop_tables(spark)
    once = amplify(orders, "order_id", schemas.ORDER_TIMESTAMPS)
    twice = amplify(once, "order_id", schemas.ORDER_TIMESTAMPS)
    assert twice.count() == once.count() + 5 * once.filter("order_id NOT LIKE '%-%'").count()
    assert twice.filter("order_id LIKE '%-%-%'").count() == 0


def test_order_level_reports(spark):
    customers, orders, items = shop_tables(spark)
    status = as_set(plan.revenue_by_status_year(orders, items))
    assert ("canceled", 2018, 1, 1, D("99.00")) in status
    aov = {(r.customer_state, r.purchase_year): r.avg_order_value for r in plan.avg_order_value_by_state_year(customers, orders, items).collect()}
    assert aov[("SP", 2018)] == D("15.25")
    hist = as_set(plan.items_per_order_histogram(orders, items))
    assert hist == {(0, 1), (1, 5), (2, 2)}
    assert as_set(plan.orders_without_items(orders, items)) == {("o8", "delivered")}
    assert as_set(plan.customers_without_orders(customers, orders)) == {("c3", "MG")}
