"""How likely an order is to arrive after its promised date, told at purchase.

Only what is known at purchase is used: the time left until the promised date. The model is a
logistic regression on earlier deliveries, fitted on their counts per whole day promised, so
the orders are read once and the fit's input stays small however many there are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.dates import ts_literal

PURCHASED, DELIVERED_AT, PROMISED = "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
#: promised times beyond this many days, either way, count as this many
MOST_DAYS = 365.0


@dataclass(frozen=True)
class LateRisk:
    """Log-odds of being late: ``constant + per_day * promised days``; ``share`` where no date was promised."""

    constant: float
    per_day: float
    share: float


def _promised_days() -> Column:
    days = F.timestamp_diff("SECOND", F.col(PURCHASED), F.col(PROMISED)) / F.lit(86_400.0)
    return F.greatest(F.lit(-MOST_DAYS), F.least(F.lit(MOST_DAYS), days))


def fit_late_risk(orders: DataFrame, before: str | dt.datetime) -> LateRisk:
    """Learn from orders purchased and delivered before a time.

    Without both late and punctual ones among them, every order gets the same risk: their
    smoothed share of late ones, which is one half if there are none at all.
    """
    until = ts_literal(before)
    known = orders.filter((F.col("order_status") == "delivered") & (F.col(PURCHASED) < until) & (F.col(DELIVERED_AT) < until))
    late = (F.col(DELIVERED_AT) > F.col(PROMISED)).cast("double").alias("late")
    days = (F.floor(_promised_days()) + F.lit(0.5)).alias("days")
    counts = known.filter(F.col(PROMISED).isNotNull()).groupBy(days, late).agg(F.count(F.lit(1)).cast("double").alias("n"))
    total = counts.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("late")).alias("late")).first()
    n, n_late = total["n"] or 0.0, total["late"] or 0.0
    share = (n_late + 1) / (n + 2)
    if n_late in (0.0, n):
        return LateRisk(0.0, 0.0, share)
    rows = VectorAssembler(inputCols=["days"], outputCol="features").transform(counts)
    model = LogisticRegression(labelCol="late", weightCol="n").fit(rows)
    return LateRisk(model.intercept, float(model.coefficients[0]), share)


def late_delivery_risk(orders: DataFrame, since: str | dt.datetime = "2019-01-01 00:00:00") -> DataFrame:
    """``order_id`` and ``late_risk`` (0 to 1) of every order purchased from ``since`` on, learned from earlier ones."""
    model = fit_late_risk(orders, since)
    scored = orders.filter(F.col(PURCHASED) >= ts_literal(since))
    risk = F.lit(model.share)
    if model.per_day:
        odds = F.lit(model.constant) + F.lit(model.per_day) * _promised_days()
        risk = F.when(F.col(PROMISED).isNull(), risk).otherwise(1 / (1 + F.exp(-odds)))
    return scored.select("order_id", risk.alias("late_risk"))
