"""How long deliveries take, with orders still under way counted as "at least this long"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.dates import ts_literal
from kestrel.plans.commerce import TS

ARRIVED = "order_delivered_customer_date"
AS_OF = "2019-06-01 00:00:00"
#: orders of these statuses never arrive
GIVEN_UP = ["canceled", "unavailable"]


def delivery_time_curve_by_state(customers: DataFrame, orders: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per state and number of days with a delivery: the share of orders that wait longer (Kaplan-Meier).

    What happened at ``as_of`` or later isn't known. A median of finished deliveries alone looks too
    good, as slow ones are still missing from it. Orders are first counted per state and number of
    days, a table as small as the longest delivery is short, on which the running totals are made.
    """
    known = F.col(ARRIVED) < ts_literal(as_of)
    until = F.when(known, F.col(ARRIVED)).otherwise(ts_literal(as_of))
    status = F.coalesce("order_status", F.lit(""))
    kept = orders.where(
        (F.col(TS) < ts_literal(as_of))
        & ~status.isin(GIVEN_UP)
        & ~((status == "delivered") & F.col(ARRIVED).isNull())
        & F.coalesce(F.col(ARRIVED) >= F.col(TS), F.lit(True))
    )
    days = F.floor(F.timestamp_diff("SECOND", F.col(TS), until) / 86400).cast("int")
    timed = kept.select("customer_id", days.alias("days"), F.coalesce(known, F.lit(False)).cast("long").alias("delivered"))
    placed = timed.join(customers.select("customer_id", "customer_state"), "customer_id")
    counted = placed.groupBy("customer_state", "days").agg(F.count(F.lit(1)).alias("orders"), F.sum("delivered").alias("delivered"))
    state = Window.partitionBy("customer_state")
    so_far, from_here = state.orderBy("days").rowsBetween(Window.unboundedPreceding, 0), state.orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    risk = counted.withColumn("at_risk", F.sum("orders").over(from_here))
    curve = risk.withColumn("share_waiting", F.product(1 - F.col("delivered") / F.col("at_risk")).over(so_far))
    return curve.where("delivered > 0").select("customer_state", "days", "at_risk", "delivered", "share_waiting")


DELIVERY_TIME_CURVE_BY_STATE_SQL = f"""
WITH kept AS (
  SELECT customer_state, coalesce(order_delivered_customer_date < TIMESTAMP '{AS_OF}', false) AS arrived,
         (epoch_us(CASE WHEN order_delivered_customer_date < TIMESTAMP '{AS_OF}' THEN order_delivered_customer_date ELSE TIMESTAMP '{AS_OF}' END)
          - epoch_us(order_purchase_timestamp)) // 86400000000 AS days
  FROM shop_orders JOIN shop_customers USING (customer_id)
  WHERE order_purchase_timestamp < TIMESTAMP '{AS_OF}' AND (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
    AND NOT (order_status IS NOT DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NULL)
    AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= order_purchase_timestamp)
), risk AS (
  SELECT d.customer_state, d.days, d.delivered,
         (SELECT count(*) FROM kept k WHERE k.customer_state IS NOT DISTINCT FROM d.customer_state AND k.days >= d.days) AS at_risk
  FROM (SELECT customer_state, days, count(*) AS delivered FROM kept WHERE arrived GROUP BY 1, 2) d
)
SELECT customer_state, days::INT AS days, at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY days) AS share_waiting
FROM risk
"""
