"""Each sale next to the price at which its product was sold the time before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numeric import half_up_sql, percent_change
from kestrel.operators.numbering import running_count_balanced
from kestrel.plans.commerce import TS

COLUMNS = ["order_id", "order_item_id", "product_id", TS, "price", "previous_purchase", "previous_price", "price_change_pct"]


def price_since_previous_sale(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every line with the latest earlier purchase time of its product and the lowest price at that time.

    Lines of one product at one time share their previous sale; a product's first time has none.
    Lines without product, price or purchase time are left out. The purchase times of a product are
    numbered over several tasks, and each time then finds the one before by its number: an equality
    join, in which no product's sales have to meet in one task.
    """
    placed = orders.select("order_id", TS).where(F.col("order_id").isNotNull() & F.col(TS).isNotNull())
    lines = items.select("order_id", "order_item_id", "product_id", "price").where("product_id IS NOT NULL AND price IS NOT NULL").join(placed, "order_id")
    times = running_count_balanced(lines.groupBy("product_id", TS).agg(F.min("price").alias("lowest")), "product_id", [TS], "number")
    earlier = times.select("product_id", (F.col("number") + 1).alias("number"), F.col(TS).alias("previous_purchase"), F.col("lowest").alias("previous_price"))
    linked = times.join(earlier, ["product_id", "number"]).select("product_id", TS, "previous_purchase", "previous_price")
    return lines.join(linked, ["product_id", TS], "left").withColumn("price_change_pct", percent_change("price", "previous_price", 2, 18)).select(*COLUMNS)


PRICE_SINCE_PREVIOUS_SALE_SQL = f"""
WITH lines AS (
  SELECT i.order_id, order_item_id, product_id, order_purchase_timestamp AS ts, price FROM shop_items i JOIN shop_orders o USING (order_id)
  WHERE product_id IS NOT NULL AND price IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), times AS (SELECT product_id, ts, min(price) AS lowest FROM lines GROUP BY 1, 2),
linked AS (
  SELECT product_id, ts, lag(ts) OVER w AS previous_purchase, lag(lowest) OVER w AS previous_price
  FROM times WINDOW w AS (PARTITION BY product_id ORDER BY ts)
)
SELECT order_id, order_item_id, product_id, ts, price, previous_purchase, previous_price,
       CAST({half_up_sql("(price - previous_price) * 100", "previous_price", 2)} AS DECIMAL(18,2)) AS price_change_pct
FROM lines JOIN linked USING (product_id, ts)
"""
