"""Expected orders per state and day, for planning staff and deliveries ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.dates import ts_literal
from kestrel.plans.commerce import TS

START = dt.date(2019, 4, 1)
DAYS = 91
#: days of orders that the trend is fitted on
HISTORY_DAYS = 3 * 364
#: a state with a shorter history is expected to stay at its mean
LEAST_TREND_DAYS = 182


def forecast_orders_by_state(customers: DataFrame, orders: DataFrame, start: dt.date = START, days: int = DAYS) -> DataFrame:
    """The orders expected in each state on each of ``days`` days from ``start``, learnt from earlier orders only.

    Each state follows its own straight line, fitted by least squares to its orders per day since
    its first one, and all share one weekly pattern. A line through daily counts needs only their sum
    and the sum of count times day, so days without orders need no rows. What is fitted is a table
    of counts per state and day; orders themselves are only counted. Yearly seasons aren't modelled.
    """
    past = orders.where(F.col(TS) < ts_literal(f"{start} 00:00:00")).select("customer_id", F.to_date(TS).alias("day"))
    placed = past.join(customers.where("customer_state is not null").select("customer_id", "customer_state"), "customer_id")
    ago = F.greatest(F.date_diff("day", F.lit(start)), F.lit(-HISTORY_DAYS - 1)).alias("x")  # -1 is the last day known
    counted = placed.groupBy("customer_state", ago).agg(F.count(F.lit(1)).alias("orders"))
    # states whose orders are all too old to learn from stay, with nothing expected
    counted = counted.withColumn("orders", F.when(F.col("x") >= -HISTORY_DAYS, F.col("orders")))

    length = F.least(-F.min("x"), F.lit(HISTORY_DAYS)).cast("double")
    states = counted.groupBy("customer_state").agg(
        length.alias("length"), F.coalesce(F.sum("orders"), F.lit(0)).alias("n"), F.coalesce(F.sum(F.col("orders") * F.col("x")), F.lit(0)).alias("nx")
    )
    middle = -(F.col("length") + 1) / 2
    spread = F.col("length") * (F.col("length") * F.col("length") - 1) / 12
    slope = F.when(F.col("length") >= LEAST_TREND_DAYS, (F.col("nx") - F.col("n") * middle) / spread).otherwise(0.0)
    lines = states.select("customer_state", (F.col("n") / F.col("length")).alias("mean"), middle.alias("middle"), slope.alias("slope"))

    weekday = F.dayofweek(F.date_add(F.lit(start), F.col("x")))
    daily = counted.groupBy("x").agg(F.sum("orders").alias("orders"))
    means = [F.avg(F.when(weekday == d, F.col("orders"))) / F.avg("orders") for d in range(1, 8)]
    week = daily.agg(F.array(*[F.coalesce(m, F.lit(1.0)) for m in means]).alias("week")).scalar()

    ahead = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("x"))
    expected = F.greatest(F.col("mean") + F.col("slope") * (F.col("x") - F.col("middle")), F.lit(0.0))
    return ahead.select(
        "customer_state",
        F.date_add(F.lit(start), F.col("x")).alias("day"),
        (expected * F.element_at(week, weekday)).alias("expected_orders"),
    )
