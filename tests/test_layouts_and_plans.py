"""Physical plans: pushed filters, pruned folders, partial limits, no Python in the hot path."""

import pytest
from pyspark.sql import functions as F

from kestrel.jobs import commerce as cj
from kestrel.jobs.common import shop
from kestrel.plans import commerce as cp
from kestrel.plans import listings as lp
from kestrel.sources.layout import read_date_layout, write_date_layout
from kestrel.sources.tables import read_table
from tests.conftest import scale_dir


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def files_read(df) -> int:
    """Execute ``df`` and return the files its scans read (the scan's own metric)."""
    qe = df._jdf.queryExecution()
    df.collect()
    plan = qe.executedPlan()
    leaves = plan.collectLeaves()
    total = 0
    for i in range(leaves.size()):
        metric = leaves.apply(i).metrics().get("numFiles")
        if metric.isDefined():
            total += metric.get().value()
    return total


def test_flagship_pushes_filters_and_prunes_columns(spark):
    df = cj.revenue_for_period(spark, scale_dir("sf0.01"))
    text = plan_text(df)
    assert "GreaterThanOrEqual(order_purchase_timestamp,2018-01-01T00:00)" in text
    assert "EqualTo(order_status,delivered)" in text
    assert "ReadSchema: struct<order_id:string,order_item_id:int,price:decimal(10,2)>" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "CartesianProduct" not in text


def test_survivor_choice_is_limited_before_the_shuffle(spark):
    raw = spark.read.parquet(f"{scale_dir('sf0.01')}/raw_listings.parquet")
    text = plan_text(lp.ListingsCleaning(raw).listings(), "simple")
    assert "WindowGroupLimit" in text and "Partial" in text
    assert text.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in text


def test_date_layout_same_rows_and_fewer_files(spark, scratch):
    data = scale_dir("sf0.01")
    _, orders, _ = shop(spark, data)
    write_date_layout(orders, f"{scratch}/orders_by_date")
    laid = read_date_layout(spark, f"{scratch}/orders_by_date", "delivered", "2018-01-01", "2019-01-01")
    plain = cp._orders(orders, "delivered", "2018-01-01", "2019-01-01")
    assert sorted(laid.select("order_id").collect()) == sorted(plain.select("order_id").collect())
    everything = files_read(read_table(spark, f"{scratch}/orders_by_date").select("order_id"))
    pruned = files_read(laid.select("order_id"))
    assert 0 < pruned < everything
    full = read_date_layout(spark, f"{scratch}/orders_by_date")
    assert full.count() == orders.count()


def test_bucketed_lines_join_without_exchange(spark, scratch):
    from kestrel.jobs.layouts import read_lines_layout, write_lines_layout

    data = scale_dir("sf0.01")
    customers, orders, items = shop(spark, data)
    write_lines_layout(items, orders, f"{scratch}/items", "test_items_by_order")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        laid = read_lines_layout(spark, "test_items_by_order", "2018-01-01", "2019-01-01")
        df = cp.revenue_for_period(customers, orders, laid)
        df.collect()
        plan = plan_text(df, "simple")
        scan_at = plan.index("test_items_by_order")
        line = plan[:scan_at].rsplit("\n", 3)
        assert "Exchange" not in line[-1]
        assert "SelectedBucketsCount" in plan
        assert sorted(df.collect()) == sorted(cp.revenue_for_period(customers, orders, items).collect())
        assert files_read(laid.select("order_id")) < files_read(read_lines_layout(spark, "test_items_by_order").select("order_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("rsd_groups", ["sf0.01"])
def test_approx_distinct_buyers_within_bounds(spark, rsd_groups):
    customers, orders, _ = shop(spark, scale_dir(rsd_groups))
    est = {(r.customer_state, r.purchase_year): (r.orders, r.buyers_est) for r in cp.approx_distinct_buyers_by_state_year(customers, orders).collect()}
    exact = (
        orders.filter("order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL")
        .join(customers, "customer_id")
        .groupBy("customer_state", F.year("order_purchase_timestamp").alias("y"))
        .agg(F.count_distinct("customer_unique_id").alias("n"))
        .collect()
    )
    for r in exact:
        orders_n, guess = est[(r.customer_state, r.y)]
        assert guess <= orders_n
        assert abs(guess - r.n) <= 0.05 * r.n


def test_heavy_sellers_exact_bounds(spark):
    items = spark.read.parquet(f"{scale_dir('sf0.01')}/shop_items.parquet")
    n = items.count()
    got = {r.seller_id: r.line_count for r in cp.heavy_sellers(items).collect()}
    counts = {r.seller_id: r["count"] for r in items.filter("seller_id IS NOT NULL").groupBy("seller_id").count().collect()}
    for seller, c in counts.items():
        if c / n >= 0.01:
            assert got.get(seller) == c
        if c / n < 0.005:
            assert seller not in got


def test_price_quantiles_rank_error(spark):
    listings = lp.clean_listings(spark.read.parquet(f"{scale_dir('sf0.01')}/raw_listings.parquet"))
    prices = {}
    for r in listings.select("neighbourhood_group", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in lp.approx_price_quantiles_by_region(listings).collect():
        ps = sorted(prices[r.region])
        n = len(ps)
        for q, v in ((0.5, r.p50_price), (0.9, r.p90_price)):
            assert v in ps
            lo = sum(1 for p in ps if p < v)
            hi = sum(1 for p in ps if p <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_file_skip_report_names_the_files_a_range_reads(spark, scratch):
    data = scale_dir("sf0.01")
    _, orders, _ = shop(spark, data)
    write_date_layout(orders, f"{scratch}/by_date")
    laid = read_table(spark, f"{scratch}/by_date")
    report = cp.file_skip_report(laid, "2018-01-01", "2019-01-01").collect()
    assert sum(r.row_count for r in report) == orders.count()
    needed = {r.file_path for r in report if r.needed}
    assert needed and len(needed) < len(report)
    in_range = laid.filter("order_purchase_timestamp >= '2018-01-01' AND order_purchase_timestamp < '2019-01-01'")
    touched = {r.f for r in in_range.select(F.col("_metadata.file_path").alias("f")).distinct().collect()}
    assert touched == needed
