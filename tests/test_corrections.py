"""Revenue kept current under random changes, against a full recount after every batch."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from kestrel import schemas
from kestrel.jobs import corrections
from kestrel.plans.commerce import revenue_by_state_year
from tests.compare import rows

STATES = ["SP", "RJ", None]


def made_up(r, ids):
    """Random orders with random lines, written for the test; some lines are repeated."""
    orders, lines = [], []
    for i in ids:
        when = r.choice([None, dt.datetime(r.choice([2017, 2018]), 5, 1)])
        orders.append((i, r.choice(["c0", "c1", "c2", "nobody", None]), r.choice(["delivered", "delivered", "canceled", None]), when, None, None, None, None))
        for _ in range(r.randint(0, 3)):
            line = (i, r.choice([None, 1, 2]), "p", "s", None, r.choice([None, Decimal("0.00"), Decimal("12.50")]), None)
            lines += [line] * r.choice([1, 1, 2])
    return orders, lines


def test_totals_equal_a_recount_after_every_batch(spark, scratch):
    r = random.Random(8)
    path = f"{scratch}/shop"
    customers = spark.createDataFrame([(f"c{n}", "u", None, None, s) for n, s in enumerate(STATES)], schemas.SHOP_CUSTOMERS)
    frames = lambda orders, lines: (spark.createDataFrame(orders, schemas.SHOP_ORDERS), spark.createDataFrame(lines, schemas.SHOP_ITEMS))
    orders, lines = made_up(r, [f"o{n}" for n in range(40)])
    corrections.start_revenue(customers, *frames(orders, [*lines, (None, 1, "p", "s", None, None, None)]), path)
    for batch in range(4):
        ids = r.sample([f"o{n}" for n in range(60)], 20)
        gone, changed = ids[:6], made_up(r, ids[6:])
        orders = [o for o in orders if o[0] not in ids] + changed[0]
        lines = [i for i in lines if i[0] not in ids] + changed[1]
        changes = corrections.Changes(*frames(*changed), spark.createDataFrame([(i,) for i in gone], "order_id string"))
        assert corrections.apply_changes(customers, changes, path, f"batch {batch}")
        want = rows(map(tuple, revenue_by_state_year(customers, *frames(orders, lines)).collect()))
        assert rows(map(tuple, corrections.current_revenue(spark, path).collect())) == want
        assert not corrections.apply_changes(customers, changes, path, f"batch {batch}")
        assert rows(map(tuple, corrections.current_revenue(spark, path).collect())) == want
        if batch == 1:
            corrections.settle(spark, path)
        assert rows(map(tuple, corrections.current_orders(spark, path).select(*schemas.SHOP_ORDERS.names).collect())) == rows(orders)
    found = corrections.current_lines(spark, path).where("order_id IS NOT NULL").select(*schemas.SHOP_ITEMS.names)
    assert rows(map(tuple, found.collect())) == rows(lines)


def test_a_stopped_batch_leaves_all_tables_and_can_be_applied_again(spark, scratch, monkeypatch):
    r = random.Random(9)
    path = f"{scratch}/shop"
    customers = spark.createDataFrame([("c0", "u", None, None, "SP")], schemas.SHOP_CUSTOMERS)
    orders, lines = made_up(r, ["a", "b", "c", "d"])
    orders, lines = spark.createDataFrame(orders, schemas.SHOP_ORDERS), spark.createDataFrame(lines, schemas.SHOP_ITEMS)
    corrections.start_revenue(customers, orders, lines, path)
    before = corrections.current_orders(spark, path).count()
    changes = corrections.Changes(orders.limit(0), lines.limit(0), orders.select("order_id"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(corrections, "publish_together", stop)
        with pytest.raises(RuntimeError):
            corrections.apply_changes(customers, changes, path, "all gone")
    assert corrections.current_orders(spark, path).count() == before
    assert corrections.apply_changes(customers, changes, path, "all gone")
    assert corrections.current_orders(spark, path).count() == corrections.current_revenue(spark, path).count() == 0
