"""Erased persons leave both shop tables, and the reports stay as they were."""

from collections import Counter

import pytest

from kestrel.jobs import erasure
from kestrel.jobs.common import shop
from kestrel.operators.constraints import ConstraintViolation
from kestrel.plans.commerce import revenue_by_state_year
from kestrel.sources.tables import read_table, table_exists
from tests.conftest import scale_dir


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erased_persons_are_gone_and_reports_stay(spark, scratch, scale):
    customers, orders, items = shop(spark, scale_dir(scale))
    persons = customers.where("customer_unique_id LIKE '7%'").select("customer_unique_id")
    gone = {c.customer_id: c for c in customers.collect() if (c.customer_unique_id or "").startswith("7")}
    assert gone
    read = lambda folders: [read_table(spark, f, df.schema) for f, df in zip(folders, (customers, orders))]
    new_customers, new_orders = read(erasure.erase_persons(customers, orders, persons, f"{scratch}/first"))

    old_ids = {c.customer_id for c in customers.collect()}
    kept = [c for c in new_customers.collect() if c.customer_id in old_ids]
    fresh = [c for c in new_customers.collect() if c.customer_id not in old_ids]
    assert Counter(kept) == Counter(c for c in customers.collect() if c.customer_id not in gone)
    assert len({c.customer_id for c in fresh}) == len(fresh) == len(gone)
    assert all(c.customer_unique_id is c.customer_zip_code_prefix is c.customer_city is None for c in fresh)
    assert Counter(c.customer_state for c in fresh) == Counter(c.customer_state for c in gone.values())

    before, after = ({o.order_id: o for o in df.collect()} for df in (orders, new_orders))
    states = {c.customer_id: c.customer_state for c in fresh}
    assert before.keys() == after.keys()
    for order_id, o in before.items():
        new = after[order_id]
        assert new[2:] == o[2:]
        if o.customer_id in gone:
            assert states[new.customer_id] == gone[o.customer_id].customer_state
        else:
            assert new == o
    assert rows(revenue_by_state_year(new_customers, new_orders, items)) == rows(revenue_by_state_year(customers, orders, items))

    again = read(erasure.erase_persons(new_customers, new_orders, persons, f"{scratch}/second"))
    assert [rows(df) for df in again] == [rows(new_customers), rows(new_orders)]


def test_nothing_is_replaced_when_an_order_would_lose_its_customer(spark, scratch, monkeypatch):
    customers, orders, _ = shop(spark, scale_dir("sf0.001"))
    counts = iter([0, 1])
    monkeypatch.setattr(erasure, "_without_customer", lambda *_: next(counts))
    with pytest.raises(ConstraintViolation):
        erasure.erase_persons(customers, orders, customers.limit(3), scratch)
    assert not table_exists(spark, f"{scratch}/shop_orders")
