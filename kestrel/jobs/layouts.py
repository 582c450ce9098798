"""Growing and laying out the shop tables, and reports that read those copies.

* Amplification writes orders and lines grown sixfold (copies with suffixed keys and
  shifted times) before anything joins them: the row count of an ``explode`` is unknown to
  the optimizer, and a written table carries real file sizes into join planning.
* The date layout of orders and the key layout of lines answer the flagship report with
  pruned folders and a join that leaves the line table where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.jobs.common import read_source, shop
from kestrel.operators.amplify import amplify, restore_originals
from kestrel.plans import commerce as plan
from kestrel.session import new_work_dir, run_concurrently
from kestrel.sources.curve import write_curve_layout
from kestrel.sources.layout import read_date_layout, write_date_layout, write_key_layout
from kestrel.sources.tables import publish, read_staged, read_table, stage

COPIES = 5
STEP_DAYS = 15


def write_amplified(orders: DataFrame, items: DataFrame, out_dir: str, copies: int = COPIES, step_days: int = STEP_DAYS) -> tuple[str, str]:
    """Write amplified orders and lines under ``out_dir``; both are published only after both are written.

    Copies are made from original keys only, so rerunning on a stopped run's output, or on
    already amplified tables, never copies a copy.
    """
    spark = orders.sparkSession
    o, i = run_concurrently(
        lambda: stage(amplify(orders, "order_id", schemas.ORDER_TIMESTAMPS, copies, step_days), f"{out_dir}/shop_orders"),
        lambda: stage(amplify(items, "order_id", ["shipping_limit_date"], copies, step_days), f"{out_dir}/shop_items"),
    )
    publish(spark, o)
    publish(spark, i)
    return o.table_dir, i.table_dir


def _amplified(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    customers, orders, items = shop(spark, data_dir)
    o_dir, i_dir = write_amplified(orders, items, new_work_dir(spark, "amplify"))
    return customers, read_table(spark, o_dir, schemas.SHOP_ORDERS), read_table(spark, i_dir, schemas.SHOP_ITEMS)


def amplify_commerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amplified orders (the lines are written alongside)."""
    return _amplified(spark, data_dir)[1]


def amplify_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amplified order lines."""
    items = read_source(spark, data_dir, "shop_items")
    table_dir = f"{new_work_dir(spark, 'amplify')}/shop_items"
    publish(spark, stage(amplify(items, "order_id", ["shipping_limit_date"], COPIES, STEP_DAYS), table_dir))
    return read_table(spark, table_dir, schemas.SHOP_ITEMS)


def revenue_for_period_amplified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2018 revenue report on orders and lines grown sixfold (written first)."""
    return plan.revenue_for_period(*_amplified(spark, data_dir))


def revenue_by_state_year_amplified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-years revenue report on orders and lines grown sixfold (written first)."""
    return plan.revenue_by_state_year(*_amplified(spark, data_dir))


def restore_original_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amplify the orders, then recover the originals from the amplified table."""
    return restore_originals(_amplified(spark, data_dir)[1], "order_id")


ITEMS_TABLE = "kestrel_items_by_order"


def _items_table(work_dir: str) -> str:
    """A catalog name of one run's own, so that runs at the same time don't replace each other's table."""
    return f"{ITEMS_TABLE}_{work_dir.rstrip('/').rsplit('/', 1)[-1]}"


ITEM_LAYOUT_COLUMNS = ["order_id", "order_item_id", "price"]
ORDER_YEAR = "part_order_year"


def lines_with_order_year(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with the purchase year of their order (NULL when the order is unknown).

    Used as a folder column of the line layout: a report on one purchase year then reads
    only that year's lines. Lines keep their own columns unchanged.
    """
    years = orders.select("order_id", F.year(plan.TS).alias(ORDER_YEAR)).filter(F.col("order_id").isNotNull())
    return items.join(years, "order_id", "left")


def write_lines_layout(items: DataFrame, orders: DataFrame, table_dir: str, table_name: str = ITEMS_TABLE) -> str:
    """The key layout of lines: bucketed by ``order_id``, in folders by their order's year."""
    return write_key_layout(
        lines_with_order_year(items, orders), table_name, table_dir, "order_id", ITEM_LAYOUT_COLUMNS, partition_by=[ORDER_YEAR]
    )


def read_lines_layout(spark: SparkSession, table_name: str = ITEMS_TABLE, start=None, end=None) -> DataFrame:
    """Lines from the key layout; with a time range only the folders of the years it touches."""
    from kestrel.functions.dates import year_bounds

    lines = spark.table(table_name)
    first, last = year_bounds(start, end)
    if first is not None:
        lines = lines.filter(F.col(ORDER_YEAR) >= first)
    if last is not None:
        lines = lines.filter(F.col(ORDER_YEAR) <= last)
    return lines.select(*ITEM_LAYOUT_COLUMNS)


def layout_orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date layout of orders and return it read back in full."""
    table_dir = f"{new_work_dir(spark, 'layouts')}/orders_by_date"
    write_date_layout(read_source(spark, data_dir, "shop_orders"), table_dir)
    return read_date_layout(spark, table_dir)


def layout_items_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bucketed key layout of order lines and return it read back in full."""
    _, orders, items = shop(spark, data_dir)
    work = new_work_dir(spark, "layouts")
    write_lines_layout(items, orders, f"{work}/items_by_order", _items_table(work))
    return read_lines_layout(spark, _items_table(work))


def revenue_for_period_on_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report answered from the two layouts; same rows as on the plain tables."""
    work = new_work_dir(spark, "layouts")
    customers, orders, items = shop(spark, data_dir)
    run_concurrently(
        lambda: write_date_layout(orders, f"{work}/orders_by_date"),
        lambda: write_lines_layout(items, orders, f"{work}/items_by_order", _items_table(work)),
    )
    start, end = "2018-01-01", "2019-01-01"
    laid_orders = read_date_layout(spark, f"{work}/orders_by_date", plan.DELIVERED, start, end)
    laid_lines = read_lines_layout(spark, _items_table(work), start, end)
    return plan.revenue_for_period(customers, laid_orders, laid_lines, start, end)


#: the columns that readers of the order lines filter on
LINE_FILTERS = {"purchase": plan.TS, "seller": "seller_id", "product": "product_id"}


def write_lines_for_any_filter(items: DataFrame, orders: DataFrame, out_dir: str, files: int = 64) -> DataFrame:
    """Write order lines with their order's purchase time, laid out for filters on time, seller or product.

    Returns the index of the written files. ``read_curve_layout`` reads the lines with ``LINE_FILTERS``.
    """
    times = orders.where(F.col("order_id").isNotNull()).select("order_id", plan.TS)
    timed = stage(items.join(times, "order_id", "left").select(*items.columns, plan.TS), f"{out_dir}/_timed")
    return write_curve_layout(read_staged(items.sparkSession, timed), out_dir, LINE_FILTERS, files)


def layout_lines_for_any_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay out all order lines for filters on time, seller or product, and return the index of the files."""
    _, orders, items = shop(spark, data_dir)
    return write_lines_for_any_filter(items, orders, new_work_dir(spark, "layouts"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the growth and layout jobs, over views named after the tables.
# ---------------------------------------------------------------------------------------

_AMPLIFIED_CTE = """
WITH copies AS (SELECT range AS i FROM range(0, 6)),
big_orders AS (
  SELECT CASE WHEN i = 0 THEN order_id ELSE order_id || '-' || CAST(i AS VARCHAR) END AS order_id,
         customer_id, order_status,
         order_purchase_timestamp + to_days(CAST(15 * i AS INTEGER)) AS order_purchase_timestamp,
         order_approved_at + to_days(CAST(15 * i AS INTEGER)) AS order_approved_at,
         order_delivered_carrier_date + to_days(CAST(15 * i AS INTEGER)) AS order_delivered_carrier_date,
         order_delivered_customer_date + to_days(CAST(15 * i AS INTEGER)) AS order_delivered_customer_date,
         order_estimated_delivery_date + to_days(CAST(15 * i AS INTEGER)) AS order_estimated_delivery_date
  FROM shop_orders CROSS JOIN copies
  WHERE i = 0 OR (order_id IS NOT NULL AND NOT contains(order_id, '-'))
),
big_items AS (
  SELECT CASE WHEN i = 0 THEN order_id ELSE order_id || '-' || CAST(i AS VARCHAR) END AS order_id,
         order_item_id, product_id, seller_id,
         shipping_limit_date + to_days(CAST(15 * i AS INTEGER)) AS shipping_limit_date, price, freight_value
  FROM shop_items CROSS JOIN copies
  WHERE i = 0 OR (order_id IS NOT NULL AND NOT contains(order_id, '-'))
)
"""

AMPLIFY_COMMERCE_SQL = _AMPLIFIED_CTE + "SELECT * FROM big_orders"

AMPLIFY_ITEMS_SQL = _AMPLIFIED_CTE + "SELECT * FROM big_items"

RESTORE_ORIGINAL_ORDERS_SQL = "SELECT * FROM shop_orders WHERE order_id IS NOT NULL AND NOT contains(order_id, '-')"

_AMPLIFIED_REVENUE = """
SELECT c.customer_state, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
       count(i.order_item_id) AS total_items, CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue
FROM big_items i JOIN big_orders o ON i.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
"""

REVENUE_BY_STATE_YEAR_AMPLIFIED_SQL = _AMPLIFIED_CTE + _AMPLIFIED_REVENUE + "GROUP BY 1, 2"

REVENUE_FOR_PERIOD_AMPLIFIED_SQL = (
    _AMPLIFIED_CTE
    + _AMPLIFIED_REVENUE
    + """
  AND o.order_purchase_timestamp >= TIMESTAMP '2018-01-01 00:00:00'
  AND o.order_purchase_timestamp < TIMESTAMP '2019-01-01 00:00:00'
GROUP BY 1, 2
"""
)

LAYOUT_ORDERS_BY_DATE_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year
FROM shop_orders
"""

LAYOUT_ITEMS_BY_ORDER_SQL = "SELECT order_id, order_item_id, price FROM shop_items"
