"""Shop reports: revenue by state and period, sellers, products, deliveries and buyers.

All reports are lazy plans over three tables -- customers, orders and order lines -- and
use only built-in expressions. Two shapes recur:

* **Line level.** Lines are joined to their order (and customer) and aggregated by report
  keys. Aggregations run partially on each input partition before the shuffle, and joins on
  a hot key are split by adaptive execution, so one key holding a large share of the lines
  does not land whole in one task.
* **Order level.** Reports that count orders first fold lines into one row per order
  (count, sums) and then join orders. That replaces ``count(DISTINCT order_id)`` with a plain
  count and makes the join side one row per order.

Money sums stay exact ``decimal``; ratios go through ``div_half_up``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.dates import in_period, ts_literal
from kestrel.functions.numeric import div_half_up, half_up_sql, percent_change
from kestrel.functions.text import normalise_city
from kestrel.operators.numbering import running_count_balanced
from kestrel.operators.profiling import pivot_count, value_counts
from kestrel.operators.ranking import top_n

DELIVERED = "delivered"
TS = "order_purchase_timestamp"


def _orders(orders: DataFrame, status: str | None = DELIVERED, start=None, end=None, need_ts: bool = False) -> DataFrame:
    """Orders filtered on exact status and a half-open purchase-time range, pushed to the scan."""
    out = orders
    if status is not None:
        out = out.filter(F.col("order_status") == F.lit(status))
    if start is not None or end is not None or need_ts:
        out = out.filter(in_period(TS, start, end))
    return out


def _customers(customers: DataFrame, *cols: str) -> DataFrame:
    return customers.select("customer_id", *cols).filter(F.col("customer_id").isNotNull())


def _lines(items: DataFrame, *cols: str) -> DataFrame:
    return items.select("order_id", *cols).filter(F.col("order_id").isNotNull())


def _per_order(items: DataFrame) -> DataFrame:
    """One row per order id: lines, counted line numbers, price sum and price-plus-freight sum."""
    return _lines(items, "order_item_id", "price", "freight_value").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("order_item_id").alias("items"),
        F.sum("price").alias("revenue"),
        F.sum(F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0))).alias("spend"),
    )


# ---------------------------------------------------------------------------------------
# denormalised lines and the revenue family
# ---------------------------------------------------------------------------------------

ORDER_LINE_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "customer_id",
    "order_status",
    TS,
    "customer_unique_id",
    "customer_state",
]


def order_lines(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order line carrying its order and customer attributes (inner joins)."""
    o = orders.select("order_id", "customer_id", "order_status", TS).filter(F.col("customer_id").isNotNull())
    oc = o.join(_customers(customers, "customer_unique_id", "customer_state"), "customer_id")
    lines = _lines(items, "order_item_id", "product_id", "seller_id", "price", "freight_value")
    return lines.join(oc, "order_id").select(*ORDER_LINE_COLUMNS)


def _state_orders(customers: DataFrame, orders: DataFrame, status, start, end, need_ts=False) -> DataFrame:
    """Filtered orders with their customer's state and purchase year, one row per order."""
    o = _orders(orders, status, start, end, need_ts).select("order_id", "customer_id", TS)
    return o.join(_customers(customers, "customer_state"), "customer_id").select(
        "order_id", "customer_state", F.year(TS).alias("purchase_year")
    )


def revenue_by_state_year(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    status: str = DELIVERED,
    start=None,
    end=None,
) -> DataFrame:
    """Item count and exact revenue per customer state and purchase year, highest revenue first.

    ``total_items`` counts joined lines with a line number; ``total_revenue`` sums price
    (freight excluded). A NULL purchase time forms a NULL-year group unless a time range is
    given, in which case ``start <= t < end`` applies to the bare column so the scan can
    skip data.
    """
    so = _state_orders(customers, orders, status, start, end)
    lines = _lines(items, "order_item_id", "price")
    grouped = (
        lines.join(so, "order_id")
        .groupBy("customer_state", "purchase_year")
        .agg(F.count("order_item_id").alias("total_items"), F.sum("price").alias("total_revenue"))
    )
    return grouped.orderBy(F.col("total_revenue").desc_nulls_last())


def revenue_for_period(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    start="2018-01-01",
    end="2019-01-01",
    status: str = DELIVERED,
) -> DataFrame:
    """``revenue_by_state_year`` restricted to purchases in ``[start, end)`` (default: 2018)."""
    return revenue_by_state_year(customers, orders, items, status=status, start=start, end=end)


def revenue_by_state_month(customers: DataFrame, orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Monthly item count and revenue per customer state; orders without purchase time excluded."""
    o = _orders(orders, status, need_ts=True).select("order_id", "customer_id", TS)
    so = o.join(_customers(customers, "customer_state"), "customer_id").select(
        "order_id", "customer_state", F.year(TS).alias("purchase_year"), F.month(TS).alias("purchase_month")
    )
    return (
        _lines(items, "order_item_id", "price")
        .join(so, "order_id")
        .groupBy("customer_state", "purchase_year", "purchase_month")
        .agg(F.count("order_item_id").alias("total_items"), F.sum("price").alias("total_revenue"))
    )


def yoy_revenue_by_state(revenue: DataFrame) -> DataFrame:
    """Year-over-year change of revenue per state from a ``revenue_by_state_year`` result.

    The previous year is matched exactly (``year - 1``); states match NULL-safely, so the
    NULL-state group compares with itself. The input has one row per state and year, so
    the self-join is small.
    """
    cur = revenue.filter(F.col("purchase_year").isNotNull() & F.col("total_revenue").isNotNull()).select(
        "customer_state", "purchase_year", F.col("total_revenue").alias("revenue")
    )
    prev = cur.select(
        F.col("customer_state").alias("p_state"),
        (F.col("purchase_year") + 1).alias("p_year"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = cur.join(
        prev,
        cur["customer_state"].eqNullSafe(prev["p_state"]) & (cur["purchase_year"] == prev["p_year"]),
        "left",
    )
    return joined.select(
        "customer_state",
        "purchase_year",
        "revenue",
        "prev_revenue",
        percent_change("revenue", "prev_revenue", 2, 12).alias("yoy_pct"),
    )


def revenue_by_status_year(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, counted lines and revenue per order status and purchase year, all statuses."""
    per_order = _per_order(items)
    o = orders.select("order_id", "order_status", F.year(TS).alias("purchase_year"))
    return (
        per_order.join(o, "order_id")
        .groupBy("order_status", "purchase_year")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("items").alias("items"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )


def avg_order_value_by_state_year(customers: DataFrame, orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered orders and their mean basket value per state and purchase year."""
    so = _state_orders(customers, orders, status, None, None, need_ts=True)
    per_order = _per_order(items).select("order_id", "revenue")
    grouped = per_order.join(so, "order_id").groupBy("customer_state", "purchase_year").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    )
    return grouped.withColumn("avg_order_value", div_half_up("revenue", "orders", 2, 12))


def freight_ratio_by_state_year(customers: DataFrame, orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Item value, freight and freight / item value (4 places) per state and purchase year."""
    so = _state_orders(customers, orders, status, None, None, need_ts=True)
    grouped = (
        _lines(items, "price", "freight_value")
        .join(so, "order_id")
        .groupBy("customer_state", "purchase_year")
        .agg(F.sum("price").alias("item_value"), F.sum("freight_value").alias("freight"))
    )
    return grouped.withColumn("freight_ratio", div_half_up("freight", "item_value", 4, 10))


# ---------------------------------------------------------------------------------------
# sellers and products
# ---------------------------------------------------------------------------------------


def seller_revenue_by_year(orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered lines, distinct orders and revenue per seller and purchase year.

    Lines are first folded per (seller, year, order), which makes the distinct-order count
    a plain count and lets a seller holding many lines be pre-aggregated on every partition.
    """
    o = _orders(orders, status, need_ts=True).select("order_id", F.year(TS).alias("purchase_year"))
    per_seller_order = (
        _lines(items, "seller_id", "price")
        .join(o, "order_id")
        .groupBy("seller_id", "purchase_year", "order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    )
    return per_seller_order.groupBy("seller_id", "purchase_year").agg(
        F.sum("lines").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def top_sellers_by_year(seller_revenue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest revenue per purchase year (ties by seller id)."""
    ranked = top_n(
        seller_revenue.filter(F.col("seller_id").isNotNull() & F.col("revenue").isNotNull()),
        n,
        [F.col("revenue").desc(), F.col("seller_id").asc()],
        partition_by=["purchase_year"],
    )
    return ranked.select("purchase_year", F.col("rank").cast("int"), "seller_id", "revenue")


def top_products_by_revenue(orders: DataFrame, items: DataFrame, n: int = 20, status: str = DELIVERED) -> DataFrame:
    """The ``n`` products with the highest delivered revenue over all purchase times."""
    o = _orders(orders, status).select("order_id")
    per_product = (
        _lines(items, "product_id", "price")
        .filter(F.col("product_id").isNotNull())
        .join(o, "order_id")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("price").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    ranked = top_n(per_product, n, [F.col("revenue").desc(), F.col("product_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "product_id", "line_count", "revenue")


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order: shared orders, each one's orders, and lift over chance.

    A product counts once per order. Pairs come from joining the orders with themselves, so
    adaptive execution can split an order with very many products.
    """
    baskets = _lines(items, "product_id").filter(F.col("product_id").isNotNull()).distinct()
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = baskets.withColumnRenamed("product_id", "product_a").join(other, "order_id").filter("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        together.join(sizes.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(sizes.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together") * total.cast("double") / expected).alias("lift"))
    )


def heavy_sellers(items: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Sellers holding at least ``threshold`` of all lines, with exact counts and share.

    Counting per seller is one partially-aggregated pass; the total is a scalar subquery
    evaluated once, so no seller list travels through one task or the driver.
    """
    total = items.select(F.count(F.lit(1)).alias("n")).scalar()
    counts = items.filter(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(F.count(F.lit(1)).alias("line_count"))
    with_share = counts.withColumn("share", F.col("line_count").cast("double") / total.cast("double"))
    return with_share.filter(F.col("line_count") >= F.lit(threshold) * total)


def revenue_by_seller_state(customers: DataFrame, orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered lines and exact revenue per seller and customer state, any purchase time.

    Shows where a dominant seller's sales go. The seller side is aggregated partially on
    every partition, so a seller holding a large share of the lines is never one task.
    """
    o = _orders(orders, status).select("order_id", "customer_id").filter(F.col("customer_id").isNotNull())
    oc = o.join(_customers(customers, "customer_state"), "customer_id").select("order_id", "customer_state")
    return (
        _lines(items, "seller_id", "price")
        .join(oc, "order_id")
        .groupBy("seller_id", "customer_state")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("price").alias("revenue"))
    )


def seller_late_delivery(orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Per seller: delivered lines with both delivery stamps, those in late orders, late share in percent."""
    o = _orders(orders, status).filter(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )
    late = (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late")
    grouped = (
        _lines(items, "seller_id")
        .join(o.select("order_id", late), "order_id")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("late").alias("late_lines"))
    )
    return grouped.withColumn("late_pct", div_half_up(F.col("late_lines") * F.lit(100), F.col("lines"), 2, 5))


# Funnel stages: (output column, timestamp that marks reaching it).
FUNNEL_STAGES = [
    ("placed", "order_purchase_timestamp"),
    ("approved", "order_approved_at"),
    ("handed_to_carrier", "order_delivered_carrier_date"),
    ("delivered", "order_delivered_customer_date"),
]


def monthly_order_funnel(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders placed and how many reached approval, carrier and delivery.

    One pass of conditional counts; months come from the purchase time, so orders without
    one are left out.
    """
    o = orders.filter(F.col(TS).isNotNull())
    month = F.trunc(F.to_date(TS), "month").alias("purchase_month")
    return o.groupBy(month).agg(*[F.count(c).alias(name) for name, c in FUNNEL_STAGES])


# ---------------------------------------------------------------------------------------
# deliveries
# ---------------------------------------------------------------------------------------


def late_delivery_by_state_year(customers: DataFrame, orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered orders, those delivered after the promised date, and the late share in percent."""
    o = _orders(orders, status, need_ts=True).filter(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    grouped = (
        o.select("customer_id", F.year(TS).alias("purchase_year"), late.alias("late"))
        .join(_customers(customers, "customer_state"), "customer_id")
        .groupBy("customer_state", "purchase_year")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
    )
    return grouped.withColumn(
        "late_pct", div_half_up(F.col("late_orders") * F.lit(100), F.col("delivered_orders"), 2, 5)
    )


def _delivery_micros(customers: DataFrame, orders: DataFrame, status: str) -> DataFrame:
    """``(customer_state, micros)`` from purchase to delivery, one row per delivered order."""
    o = _orders(orders, status, need_ts=True).filter(F.col("order_delivered_customer_date").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col(TS), F.col("order_delivered_customer_date"))
    return o.select("customer_id", micros.alias("micros")).join(_customers(customers, "customer_state"), "customer_id").drop("customer_id")


def _days(micros) -> Column:
    return micros.cast("double") / F.lit(86_400_000_000.0)


def delivery_days_by_state(customers: DataFrame, orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Mean and worst purchase-to-delivery time in days per state (negative for bad stamps)."""
    return (
        _delivery_micros(customers, orders, status)
        .select("customer_state", _days(F.col("micros")).alias("days"))
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("days").alias("avg_days"), F.max("days").alias("max_days"))
    )


def delivery_days_quantiles_by_state(customers: DataFrame, orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Exact median and 90th-percentile (nearest rank) purchase-to-delivery days per state.

    Times are counted first and positions come from a running count over ranges of times, so
    a state with a large share of the orders is spread over many tasks.
    """
    counts = _delivery_micros(customers, orders, status).groupBy("customer_state", "micros").agg(F.count(F.lit(1)).alias("c"))
    covered = running_count_balanced(counts, "customer_state", ["micros"], "upto", weight="c")
    sizes = covered.groupBy(F.col("customer_state").alias("state")).agg(F.max("upto").alias("orders"))
    located = covered.join(sizes, F.col("customer_state").eqNullSafe(F.col("state")))
    n = F.col("orders")

    def at(position: Column) -> Column:
        held = (F.col("upto") - F.col("c") < position) & (F.col("upto") >= position)
        return F.max(F.when(held, _days(F.col("micros"))))

    picked = located.groupBy("customer_state", "orders").agg(
        at(F.floor((n + 1) / 2)).alias("lo"), at(F.floor(n / 2) + 1).alias("hi"), at(F.ceil(n * 9 / 10)).alias("p90_days")
    )
    return picked.select("customer_state", "orders", ((F.col("lo") + F.col("hi")) / 2).alias("median_days"), "p90_days")


def orders_in_transit_by_day(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with the carrier per customer state and day, from the hand-over day to the day before delivery.

    Each order adds one on its first day and takes one away on its delivery day. Summed per
    state and day, these changes give the counts as a running sum, which also fills days
    without a change; no order is copied for every day that it travels.
    """
    begin, end = F.to_date("order_delivered_carrier_date"), F.to_date("order_delivered_customer_date")
    o = orders.filter(F.col("customer_id").isNotNull() & (begin < end)).select("customer_id", begin.alias("begin"), end.alias("end"))
    spans = o.join(_customers(customers, "customer_state"), "customer_id").groupBy("customer_state", "begin", "end").agg(F.count(F.lit(1)).alias("n"))
    changes = spans.select(
        "customer_state", F.explode(F.array(*[F.struct(F.col(d).alias("day"), n.alias("change")) for d, n in (("begin", F.col("n")), ("end", -F.col("n")))])).alias("at")
    ).select("customer_state", "at.*")
    by_day = Window.partitionBy("customer_state").orderBy("day")
    counted = changes.groupBy("customer_state", "day").agg(F.sum("change").alias("change"))
    counted = counted.select("customer_state", "day", F.sum("change").over(by_day).alias("in_transit"), F.lead("day").over(by_day).alias("until"))
    days = F.explode(F.sequence("day", F.date_sub("until", 1)))
    return counted.filter("in_transit > 0").select("customer_state", days.alias("day"), "in_transit")


# ---------------------------------------------------------------------------------------
# buyers and customers
# ---------------------------------------------------------------------------------------


def buyer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of first purchase: how many of its persons buy again 0, 1, 2 ... months later.

    Persons fold to the set of months in which they bought, so even a person with very many
    orders costs one small row per partition.
    """
    month = F.trunc(F.to_date(TS), "month")
    o = orders.filter(F.col("customer_id").isNotNull() & F.col(TS).isNotNull()).select("customer_id", month.alias("month"))
    c = _customers(customers, "customer_unique_id").filter(F.col("customer_unique_id").isNotNull())
    persons = o.join(c, "customer_id").groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    active = persons.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    number = lambda d: F.year(d) * 12 + F.month(d)
    later = (number("month") - number("cohort_month")).alias("months_later")
    counted = active.groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("buyers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("retention_pct", div_half_up(F.col("buyers") * F.lit(100), F.col("cohort_size"), 2, 5))


def repeat_buyers(customers: DataFrame, orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Persons (customer_unique_id) with at least ``min_orders`` distinct orders, any status."""
    o = orders.select("order_id", "customer_id", TS).filter(F.col("customer_id").isNotNull())
    c = _customers(customers, "customer_unique_id").filter(F.col("customer_unique_id").isNotNull())
    per_order = o.join(c, "customer_id").groupBy("customer_unique_id", "order_id").agg(F.min(TS).alias("t_min"), F.max(TS).alias("t_max"))
    return (
        per_order.groupBy("customer_unique_id")
        .agg(
            F.count("order_id").alias("order_count"),
            F.min("t_min").alias("first_purchase"),
            F.max("t_max").alias("last_purchase"),
        )
        .filter(F.col("order_count") >= min_orders)
    )


def buyer_lifetime_value(customers: DataFrame, orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered orders, lines and spend (price + freight, NULL as 0) per person."""
    o = _orders(orders, status).select("order_id", "customer_id").filter(F.col("customer_id").isNotNull())
    c = _customers(customers, "customer_unique_id").filter(F.col("customer_unique_id").isNotNull())
    per_order = _per_order(items).select("order_id", "lines", "spend")
    return (
        per_order.join(o, "order_id")
        .join(c, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), F.sum("spend").cast("decimal(21,2)").alias("spend"))
    )


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Customer ids and distinct persons per state."""
    return customers.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customer_ids"), F.count_distinct("customer_unique_id").alias("persons")
    )


def city_name_counts(customers: DataFrame) -> DataFrame:
    """Customers and distinct raw spellings per state and standardised city."""
    return (
        customers.select("customer_state", normalise_city("customer_city").alias("city"), "customer_city")
        .groupBy("customer_state", "city")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_distinct("customer_city").alias("spellings"))
    )


def approx_distinct_buyers_by_state_year(
    customers: DataFrame, orders: DataFrame, status: str = DELIVERED, rsd: float = 0.01
) -> DataFrame:
    """Exact order count and HyperLogLog++ estimate of distinct persons per state and year.

    The sketch has a fixed size per group whatever the data volume; the estimate is capped
    at the order count, which is a hard upper bound on distinct buyers.
    """
    o = _orders(orders, status, need_ts=True).select("customer_id", F.year(TS).alias("purchase_year"))
    grouped = (
        o.join(_customers(customers, "customer_state", "customer_unique_id"), "customer_id")
        .groupBy("customer_state", "purchase_year")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_unique_id", rsd).alias("buyers_est"),
        )
    )
    return grouped.withColumn("buyers_est", F.least("buyers_est", "orders"))


# ---------------------------------------------------------------------------------------
# profiles and integrity checks
# ---------------------------------------------------------------------------------------


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per exact status value, NULL included, sorted by status."""
    return value_counts(orders, "order_status", "order_count")


def status_year_pivot(orders: DataFrame, years: Sequence[int] = (2016, 2017, 2018, 2019)) -> DataFrame:
    """Orders per status and purchase year over a fixed list of years; empty cells are 0."""
    return pivot_count(
        orders.select("order_status", F.year(TS).alias("purchase_year")),
        ["order_status"],
        "purchase_year",
        list(years),
        [f"y{y}" for y in years],
    )


def items_per_order_histogram(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many orders have 0, 1, 2 ... lines (every order counted once)."""
    counts = _lines(items).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    per_order = orders.select("order_id").join(counts, "order_id", "left")
    return (
        per_order.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("line_count"))
        .groupBy("line_count")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


# Lifecycle checks: (name, later stamp, earlier stamp); a check holds when later < earlier.
TIMESTAMP_CHECKS = [
    ("approved_before_purchase", "order_approved_at", "order_purchase_timestamp"),
    ("carrier_before_approval", "order_delivered_carrier_date", "order_approved_at"),
    ("delivered_before_purchase", "order_delivered_customer_date", "order_purchase_timestamp"),
    ("delivered_before_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
]


def order_timestamp_anomalies(orders: DataFrame) -> DataFrame:
    """One row per (order, failed lifecycle check); both stamps must be present to fail."""
    flags = F.array(*[F.when(F.col(a) < F.col(b), F.lit(name)) for name, a, b in TIMESTAMP_CHECKS])
    return (
        orders.select("order_id", F.explode(flags).alias("anomaly"))
        .filter(F.col("anomaly").isNotNull())
    )


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that no order line references."""
    return orders.select("order_id", "order_status").join(_lines(items), "order_id", "left_anti")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer ids that no order references."""
    refs = orders.select("customer_id").filter(F.col("customer_id").isNotNull())
    return customers.select("customer_id", "customer_state").join(refs, "customer_id", "left_anti")


def duplicate_item_lines(items: DataFrame) -> DataFrame:
    """(order, line number) pairs reported by several rows, and whether those rows are identical.

    Rows are counted by all their columns first and then by key: identical rows leave one count.
    """
    return (
        items.filter(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
        .groupBy(*items.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("order_id", "order_item_id")
        .agg(F.sum("copies").alias("repeat_count"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("repeat_count") > 1)
        .select("order_id", "order_item_id", "repeat_count", (F.col("versions") == 1).alias("identical_rows"))
    )


def layout_skip_report(
    df: DataFrame,
    start="2018-01-01",
    end="2019-01-01",
    ts: str = TS,
    keys: Sequence[str] = ("order_status",),
    year_col: str = "purchase_year",
) -> DataFrame:
    """Per layout partition -- (year of ``ts``, ``keys``) -- rows, time range and whether
    ``[start, end)`` needs it.

    This is the file-skipping question a date layout answers: a partition whose time
    range misses the query range is never read. NULL years and keys are partitions too.
    """
    grouped = df.groupBy(F.year(ts).alias(year_col), *keys).agg(
        F.count(F.lit(1)).alias("row_count"), F.min(ts).alias("min_purchase"), F.max(ts).alias("max_purchase")
    )
    needed = (F.col("max_purchase") >= ts_literal(start)) & (F.col("min_purchase") < ts_literal(end))
    return grouped.withColumn("needed", F.coalesce(needed, F.lit(False)))



def file_skip_report(df: DataFrame, start="2018-01-01", end="2019-01-01", ts: str = TS) -> DataFrame:
    """Per data file of a file-backed DataFrame: rows, time range of ``ts`` and whether
    ``[start, end)`` needs the file. Predicts file skipping for a laid-out table."""
    grouped = df.select(F.col("_metadata.file_path").alias("file_path"), ts).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("row_count"), F.min(ts).alias("min_time"), F.max(ts).alias("max_time")
    )
    needed = (F.col("max_time") >= ts_literal(start)) & (F.col("min_time") < ts_literal(end))
    return grouped.withColumn("needed", F.coalesce(needed, F.lit(False)))

# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns, over views named after
# the source tables. Tests run it next to the Spark plans and compare the rows.
# ---------------------------------------------------------------------------------------

_DELIVERED_LINES_SQL = """
    FROM shop_items i
    JOIN shop_orders o ON i.order_id = o.order_id
    JOIN shop_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered'
"""

REVENUE_BY_STATE_YEAR_SQL = (
    """
SELECT c.customer_state, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
       count(i.order_item_id) AS total_items, CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue
"""
    + _DELIVERED_LINES_SQL
    + """
GROUP BY 1, 2
"""
)

REVENUE_FOR_PERIOD_SQL = (
    """
SELECT c.customer_state, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
       count(i.order_item_id) AS total_items, CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue
"""
    + _DELIVERED_LINES_SQL
    + """
  AND o.order_purchase_timestamp >= TIMESTAMP '2018-01-01 00:00:00'
  AND o.order_purchase_timestamp < TIMESTAMP '2019-01-01 00:00:00'
GROUP BY 1, 2
"""
)

REVENUE_BY_STATE_MONTH_SQL = (
    """
SELECT c.customer_state, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS purchase_month,
       count(i.order_item_id) AS total_items, CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue
"""
    + _DELIVERED_LINES_SQL
    + """
  AND o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""
)

YOY_REVENUE_BY_STATE_SQL = (
    f"""
WITH r AS (
  SELECT c.customer_state, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
         sum(i.price) AS revenue
"""
    + _DELIVERED_LINES_SQL
    + f"""
  GROUP BY 1, 2
), cur AS (SELECT * FROM r WHERE purchase_year IS NOT NULL AND revenue IS NOT NULL)
SELECT a.customer_state, a.purchase_year, CAST(a.revenue AS DECIMAL(20,2)) AS revenue,
       CAST(b.revenue AS DECIMAL(20,2)) AS prev_revenue,
       CAST({half_up_sql("(a.revenue - b.revenue) * 100", "b.revenue", 2)} AS DECIMAL(12,2)) AS yoy_pct
FROM cur a LEFT JOIN cur b
  ON a.customer_state IS NOT DISTINCT FROM b.customer_state AND b.purchase_year = a.purchase_year - 1
"""
)

SELLER_REVENUE_BY_YEAR_SQL = """
SELECT i.seller_id, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
       count(*) AS line_count, count(DISTINCT i.order_id) AS order_count,
       CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue
FROM shop_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
"""

TOP_SELLERS_BY_YEAR_SQL = (
    """
WITH s AS ("""
    + SELLER_REVENUE_BY_YEAR_SQL
    + """), r AS (
  SELECT purchase_year, CAST(row_number() OVER (PARTITION BY purchase_year ORDER BY revenue DESC, seller_id ASC) AS INTEGER) AS rank,
         seller_id, revenue
  FROM s WHERE seller_id IS NOT NULL AND revenue IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
"""
)

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH p AS (
  SELECT i.product_id, count(*) AS line_count, CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue
  FROM shop_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND i.product_id IS NOT NULL
  GROUP BY 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS rank, product_id, line_count, revenue
  FROM p WHERE revenue IS NOT NULL
)
SELECT * FROM r WHERE rank <= 20
"""

LATE_DELIVERY_BY_STATE_YEAR_SQL = """
WITH d AS (
  SELECT c.customer_state, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
         count(*) AS delivered_orders,
         count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, CAST(((2 * late_orders * 10000 + delivered_orders) // (2 * delivered_orders)) / 100 AS DECIMAL(5,2)) AS late_pct FROM d
"""

DELIVERY_DAYS_BY_STATE_SQL = """
SELECT c.customer_state, count(*) AS orders,
       avg(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS avg_days,
       max(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS max_days
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""

FREIGHT_RATIO_BY_STATE_YEAR_SQL = (
    """
WITH g AS (
  SELECT c.customer_state, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
         sum(i.price) AS item_value, sum(i.freight_value) AS freight
"""
    + _DELIVERED_LINES_SQL
    + f"""
    AND o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT customer_state, purchase_year, CAST(item_value AS DECIMAL(20,2)) AS item_value, CAST(freight AS DECIMAL(20,2)) AS freight,
       CAST({half_up_sql("freight", "item_value", 4)} AS DECIMAL(10,4)) AS freight_ratio
FROM g
"""
)

AVG_ORDER_VALUE_BY_STATE_YEAR_SQL = (
    """
WITH g AS (
  SELECT c.customer_state, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
         count(DISTINCT i.order_id) AS orders, sum(i.price) AS revenue
"""
    + _DELIVERED_LINES_SQL
    + f"""
    AND o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT customer_state, purchase_year, orders, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST({half_up_sql("revenue", "orders", 2)} AS DECIMAL(12,2)) AS avg_order_value
FROM g
"""
)

REVENUE_BY_STATUS_YEAR_SQL = """
SELECT o.order_status, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
       count(DISTINCT i.order_id) AS orders, count(i.order_item_id) AS items, CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue
FROM shop_items i JOIN shop_orders o ON i.order_id = o.order_id
GROUP BY 1, 2
"""

ORDER_LINES_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       o.customer_id, o.order_status, o.order_purchase_timestamp, c.customer_unique_id, c.customer_state
FROM shop_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
"""

REPEAT_BUYERS_SQL = """
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS order_count,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE c.customer_unique_id IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT o.order_id) >= 2
"""

BUYER_LIFETIME_VALUE_SQL = (
    """
SELECT c.customer_unique_id, count(DISTINCT i.order_id) AS orders, count(*) AS lines,
       CAST(sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS DECIMAL(21,2)) AS spend
"""
    + _DELIVERED_LINES_SQL
    + """
  AND c.customer_unique_id IS NOT NULL
GROUP BY 1
"""
)

ITEMS_PER_ORDER_HISTOGRAM_SQL = """
WITH n AS (
  SELECT o.order_id, (SELECT count(*) FROM shop_items i WHERE i.order_id = o.order_id) AS line_count
  FROM shop_orders o
)
SELECT line_count, count(*) AS order_count FROM n GROUP BY 1
"""

CUSTOMERS_BY_STATE_SQL = """
SELECT customer_state, count(*) AS customer_ids, count(DISTINCT customer_unique_id) AS persons
FROM shop_customers GROUP BY 1
"""

ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(*) AS order_count FROM shop_orders GROUP BY 1
"""

STATUS_YEAR_PIVOT_SQL = """
SELECT order_status,
       count(*) FILTER (WHERE year(order_purchase_timestamp) = 2016) AS y2016,
       count(*) FILTER (WHERE year(order_purchase_timestamp) = 2017) AS y2017,
       count(*) FILTER (WHERE year(order_purchase_timestamp) = 2018) AS y2018,
       count(*) FILTER (WHERE year(order_purchase_timestamp) = 2019) AS y2019
FROM shop_orders
WHERE year(order_purchase_timestamp) IN (2016, 2017, 2018, 2019)
GROUP BY 1
"""

ORDER_TIMESTAMP_ANOMALIES_SQL = """
SELECT order_id, 'approved_before_purchase' AS anomaly FROM shop_orders WHERE order_approved_at < order_purchase_timestamp
UNION ALL SELECT order_id, 'carrier_before_approval' FROM shop_orders WHERE order_delivered_carrier_date < order_approved_at
UNION ALL SELECT order_id, 'delivered_before_purchase' FROM shop_orders WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL SELECT order_id, 'delivered_before_carrier' FROM shop_orders WHERE order_delivered_customer_date < order_delivered_carrier_date
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, order_status FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_items i WHERE i.order_id = o.order_id)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, customer_state FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""

DUPLICATE_ITEM_LINES_SQL = """
SELECT order_id, order_item_id, count(*) AS repeat_count,
       count(DISTINCT (order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)) = 1 AS identical_rows
FROM shop_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
"""

COMMERCE_ROW_COUNTS_SQL = """
SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'shop_items', count(*) FROM shop_items
"""

LAYOUT_SKIP_REPORT_SQL = """
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year, order_status, count(*) AS row_count,
       min(order_purchase_timestamp) AS min_purchase, max(order_purchase_timestamp) AS max_purchase,
       coalesce(max(order_purchase_timestamp) >= TIMESTAMP '2018-01-01 00:00:00'
                AND min(order_purchase_timestamp) < TIMESTAMP '2019-01-01 00:00:00', false) AS needed
FROM shop_orders GROUP BY 1, 2
"""

CITY_NAME_COUNTS_SQL = """
WITH c AS (
  SELECT customer_state, customer_city,
         nullif(lower(regexp_replace(customer_city, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g')), '') AS city
  FROM shop_customers
)
SELECT customer_state, city, count(*) AS customers, count(DISTINCT customer_city) AS spellings FROM c GROUP BY 1, 2
"""

REVENUE_BY_SELLER_STATE_SQL = """
SELECT i.seller_id, c.customer_state, count(*) AS line_count, CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue
FROM shop_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY 1, 2
"""

SELLER_LATE_DELIVERY_SQL = """
SELECT i.seller_id, count(*) AS lines,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_lines,
       CAST((2 * count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) * 10000 + count(*))
            // (2 * count(*)) / 100 AS DECIMAL(5,2)) AS late_pct
FROM shop_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY 1
"""

MONTHLY_ORDER_FUNNEL_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
       count(order_purchase_timestamp) AS placed, count(order_approved_at) AS approved,
       count(order_delivered_carrier_date) AS handed_to_carrier, count(order_delivered_customer_date) AS delivered
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

DELIVERY_DAYS_QUANTILES_BY_STATE_SQL = """
WITH d AS (
  SELECT c.customer_state, (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS days
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
)
SELECT customer_state, count(*) AS orders, quantile_cont(days, 0.5) AS median_days,
       list_sort(list(days))[(count(*) * 9 + 9) // 10] AS p90_days
FROM d GROUP BY 1
"""

ORDERS_IN_TRANSIT_BY_DAY_SQL = """
WITH o AS (
  SELECT c.customer_state, CAST(order_delivered_carrier_date AS DATE) AS a, CAST(order_delivered_customer_date AS DATE) AS b
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
),
d AS (SELECT customer_state, unnest(range(a, b, INTERVAL 1 DAY)) AS day FROM o WHERE a < b)
SELECT customer_state, CAST(day AS DATE) AS day, count(*) AS in_transit FROM d GROUP BY ALL
"""

BUYER_COHORT_RETENTION_SQL = f"""
WITH p AS (
  SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS month
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
f AS (SELECT person, min(month) AS cohort FROM p GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT f.cohort, date_diff('month', f.cohort, p.month) AS later, count(*) AS buyers FROM p JOIN f USING (person) GROUP BY 1, 2)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(later AS INTEGER) AS months_later, buyers, cohort_size,
       CAST({half_up_sql("buyers * 100", "cohort_size", 2)} AS DECIMAL(5,2)) AS retention_pct
FROM g JOIN s USING (cohort)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, p.orders AS orders_a, q.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(p.orders AS DOUBLE) * q.orders) AS lift
FROM t JOIN n p ON p.product_id = product_a JOIN n q ON q.product_id = product_b
"""
