"""Shop report jobs over ``shop_customers``, ``shop_orders`` and ``shop_items``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.jobs.buyer_summaries import add_buyers, buyers_in_periods
from kestrel.jobs.common import raw_listings, read_source, shop
from kestrel.operators.profiling import labelled_counts
from kestrel.plans import commerce as plan
from kestrel.plans import delivery_times, late_risk, order_forecast, product_prices, spelling
from kestrel.session import new_work_dir


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line with its order and customer attributes, for downstream reports."""
    return plan.order_lines(*shop(spark, data_dir))


def revenue_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered item count and exact revenue per customer state and purchase year, highest revenue first."""
    return plan.revenue_by_state_year(*shop(spark, data_dir))


def revenue_for_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: delivered revenue per state for purchases in 2018."""
    return plan.revenue_for_period(*shop(spark, data_dir))


def revenue_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered item count and revenue per customer state and purchase month, for seasonal trends."""
    return plan.revenue_by_state_month(*shop(spark, data_dir))


def yoy_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of delivered revenue per customer state, in percent."""
    return plan.yoy_revenue_by_state(plan.revenue_by_state_year(*shop(spark, data_dir)))


def seller_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines, distinct orders and revenue per seller and purchase year."""
    _, orders, items = shop(spark, data_dir)
    return plan.seller_revenue_by_year(orders, items)


def top_sellers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sellers with the highest delivered revenue in each purchase year."""
    _, orders, items = shop(spark, data_dir)
    return plan.top_sellers_by_year(plan.seller_revenue_by_year(orders, items))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the highest delivered revenue over the whole period."""
    _, orders, items = shop(spark, data_dir)
    return plan.top_products_by_revenue(orders, items)


def late_delivery_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered orders that arrived after the promised date, per state and year."""
    customers, orders, _ = shop(spark, data_dir)
    return plan.late_delivery_by_state_year(customers, orders)


def delivery_days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and worst days from purchase to delivery per customer state."""
    customers, orders, _ = shop(spark, data_dir)
    return plan.delivery_days_by_state(customers, orders)


def freight_ratio_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight as a share of item value per customer state and year, delivered orders."""
    return plan.freight_ratio_by_state_year(*shop(spark, data_dir))


def avg_order_value_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders and their mean basket value per customer state and year."""
    return plan.avg_order_value_by_state_year(*shop(spark, data_dir))


def revenue_by_status_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, counted lines and item value per order status and year, all statuses."""
    _, orders, items = shop(spark, data_dir)
    return plan.revenue_by_status_year(orders, items)


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with two or more orders across their customer ids, with first and last purchase."""
    customers, orders, _ = shop(spark, data_dir)
    return plan.repeat_buyers(customers, orders)


def buyer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, lines and spend (price plus freight) per person."""
    return plan.buyer_lifetime_value(*shop(spark, data_dir))


def items_per_order_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have 0, 1, 2 ... lines."""
    _, orders, items = shop(spark, data_dir)
    return plan.items_per_order_histogram(orders, items)


def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids and distinct persons per state."""
    return plan.customers_by_state(read_source(spark, data_dir, "shop_customers"))


def city_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and raw spellings per state and standardised city."""
    return plan.city_name_counts(read_source(spark, data_dir, "shop_customers"))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per exact status value, sorted by status."""
    return plan.order_status_counts(read_source(spark, data_dir, "shop_orders"))


def status_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per status and purchase year for 2016-2019; empty cells are 0."""
    return plan.status_year_pivot(read_source(spark, data_dir, "shop_orders"))


def order_timestamp_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lifecycle timestamps are out of order, one row per failed check."""
    return plan.order_timestamp_anomalies(read_source(spark, data_dir, "shop_orders"))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that no order line references."""
    _, orders, items = shop(spark, data_dir)
    return plan.orders_without_items(orders, items)


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that no order references."""
    customers, orders, _ = shop(spark, data_dir)
    return plan.customers_without_orders(customers, orders)


def duplicate_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order, line number) pairs reported by several rows, and whether the rows are identical."""
    return plan.duplicate_item_lines(read_source(spark, data_dir, "shop_items"))


def commerce_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled row counts of the three shop tables."""
    customers, orders, items = shop(spark, data_dir)
    return labelled_counts([("shop_customers", customers), ("shop_orders", orders), ("shop_items", items)])


def approx_distinct_buyers_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders and a HyperLogLog estimate of distinct buyers per state and year."""
    customers, orders, _ = shop(spark, data_dir)
    return plan.approx_distinct_buyers_by_state_year(customers, orders)


def approx_heavy_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers holding at least 1% of all order lines, with exact counts and share."""
    return plan.heavy_sellers(read_source(spark, data_dir, "shop_items"))


def layout_skip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (purchase year, status) group: rows, time range and whether a 2018 query needs it."""
    return plan.layout_skip_report(read_source(spark, data_dir, "shop_orders"))


def revenue_by_seller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines and revenue per seller and customer state."""
    return plan.revenue_by_seller_state(*shop(spark, data_dir))


def seller_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, delivered lines in orders that arrived late, and the late share."""
    _, orders, items = shop(spark, data_dir)
    return plan.seller_late_delivery(orders, items)


def monthly_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: orders placed, approved, handed to the carrier and delivered."""
    return plan.monthly_order_funnel(read_source(spark, data_dir, "shop_orders"))


def delivery_days_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th-percentile days from purchase to delivery per customer state."""
    customers, orders, _ = shop(spark, data_dir)
    return plan.delivery_days_quantiles_by_state(customers, orders)


def orders_in_transit_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that are with the carrier on each day per customer state, to plan delivery capacity."""
    customers, orders, _ = shop(spark, data_dir)
    return plan.orders_in_transit_by_day(customers, orders)


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many persons of each month's new buyers buy again in later months."""
    customers, orders, _ = shop(spark, data_dir)
    return plan.buyer_cohort_retention(customers, orders)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than chance."""
    return plan.products_bought_together(read_source(spark, data_dir, "shop_items"))


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each order purchased from 2019 on is to arrive late, learned from earlier deliveries."""
    return late_risk.late_delivery_risk(read_source(spark, data_dir, "shop_orders"))


def price_since_previous_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line against the price at which its product was sold the time before."""
    _, orders, items = shop(spark, data_dir)
    return product_prices.price_since_previous_sale(orders, items)


def delivery_time_curve_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long deliveries take per state, orders still under way included."""
    customers, orders, _ = shop(spark, data_dir)
    return delivery_times.delivery_time_curve_by_state(customers, orders)


def forecast_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders expected per state on each day of the second quarter of 2019."""
    customers, orders, _ = shop(spark, data_dir)
    return order_forecast.forecast_orders_by_state(customers, orders)


def buyers_in_two_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated buyers at the end of 2018, in spring 2019 and in both, from daily summaries."""
    customers, orders, _ = shop(spark, data_dir)
    table_dir = f"{new_work_dir(spark, 'buyers')}/daily_buyers"
    add_buyers(customers, orders, table_dir)
    return buyers_in_periods(spark, table_dir, (dt.date(2018, 11, 1), dt.date(2018, 12, 31)), (dt.date(2019, 5, 1), dt.date(2019, 6, 30)))


def misspelled_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare misspellings of frequent regions and cities, each with the name that is probably meant."""
    regions = raw_listings(spark, data_dir).select(F.lit("region").alias("source"), F.col("neighbourhood_group").alias("name"))
    cities = read_source(spark, data_dir, "shop_customers").select(F.lit("city").alias("source"), F.col("customer_city").alias("name"))
    return spelling.misspelled_names(regions.unionByName(cities))
