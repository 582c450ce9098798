"""Properties checked over many generated inputs against plain-Python references."""

import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.functions import div_half_up, parse_date, parse_money
from kestrel.operators.amplify import amplify
from kestrel.plans import commerce as plan
from tests.fixtures import shop_tables

SHAPE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def money_reference(text):
    if text is None:
        return None
    t = text.replace("$", "").replace(",", "").strip(" ")
    if not SHAPE.match(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("100000000") else None


def random_money_text(rnd):
    parts = [rnd.choice(["", "$", "-", "+", " ", "-$"])]
    digits = "".join(rnd.choice("0123456789,") for _ in range(rnd.randint(0, 11)))
    parts.append(digits)
    if rnd.random() < 0.6:
        parts.append("." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(0, 4))))
    parts.append(rnd.choice(["", " ", "  ", "e2", "x", "."]))
    return "".join(parts)


def test_parse_money_matches_reference(spark):
    rnd = random.Random(5)
    texts = [random_money_text(rnd) for _ in range(3000)] + [None, "", "$", "99999999.995", "99999999.994"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_money("t").alias("m")).collect()
    for r in got:
        assert r.m == money_reference(r.t), r.t


def test_parse_date_matches_reference(spark):
    import datetime as dt

    rnd = random.Random(9)
    texts = []
    for _ in range(2000):
        y, m, d = rnd.randint(1900, 2030), rnd.randint(0, 13), rnd.randint(0, 32)
        texts.append(rnd.choice([f"{m}/{d}/{y}", f"{m:02d}/{d:02d}/{y}", f"{y}-{m:02d}-{d:02d}", f"{m}/{d}/{y % 100}", f" {m}/{d}/{y} "]))

    def reference(t):
        t = t.strip(" ")
        mf = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
        iso = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
        try:
            if mf:
                return dt.date(int(mf[3]), int(mf[1]), int(mf[2]))
            if iso:
                return dt.date(int(iso[1]), int(iso[2]), int(iso[3]))
        except ValueError:
            return None
        return None

    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_date("t").alias("d")).collect()
    for r in got:
        assert r.d == reference(r.t), r.t


def test_div_half_up_matches_reference(spark):
    rnd = random.Random(13)
    rows = [(Decimal(rnd.randint(-10**9, 10**9)).scaleb(-2), rnd.choice([1, 2, 3, 7, 8, 40, 999, -3])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "n decimal(20,2), d bigint")
    got = df.select("n", "d", div_half_up("n", "d", 2, 20).alias("q2"), div_half_up("n", "d", 4, 20).alias("q4")).collect()
    for r in got:
        exact = r.n / Decimal(r.d)
        assert r.q2 == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.q4 == exact.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def test_amplified_totals_are_six_times_the_originals(spark):
    customers, orders, items = shop_tables(spark)
    big_o = amplify(orders, "order_id", schemas.ORDER_TIMESTAMPS)
    big_i = amplify(items, "order_id", ["shipping_limit_date"])

    def per_state(rows):
        out = defaultdict(lambda: [0, Decimal(0)])
        for r in rows:
            out[r.customer_state][0] += r.total_items
            out[r.customer_state][1] += r.total_revenue or 0
        return out

    before = per_state(plan.revenue_by_state_year(customers, orders.filter("order_id NOT LIKE '%-%'"), items).collect())
    rest = per_state(plan.revenue_by_state_year(customers, orders.filter("order_id LIKE '%-%'"), items).collect())
    after = per_state(plan.revenue_by_state_year(customers, big_o, big_i).collect())
    for state, (n, rev) in after.items():
        assert n == 6 * before[state][0] + rest[state][0]
        assert rev == 6 * before[state][1] + rest[state][1]


def test_amplify_plans_no_shuffle(spark):
    _, orders, _ = shop_tables(spark)
    big = amplify(orders, "order_id", schemas.ORDER_TIMESTAMPS)
    text = spark._jvm.PythonSQLUtils.explainString(big._jdf.queryExecution(), "simple")
    assert "Exchange" not in text and "Generate" in text
