"""Scraped rental listings: parse, clean, account for every row, and report per region.

Cleaning rules, applied to every raw row in this order (the first that applies wins):

1. ``null_amount``   -- price or service fee does not parse as money.
2. ``null_location`` -- the region (after typo correction) is NULL.
3. ``duplicate``     -- another remaining row of the same id comes first in the survivor
   order: least price, then fee, then review date, then region (binary), NULLs last.
4. ``future_date``   -- the survivor's review year is 2024 or later (NULL dates stay).
5. ``loaded``        -- the row becomes one row of the ``listings`` table.

The plan is one scan, one per-id shuffle and a few small aggregates. Survivors are chosen
with ``row_number() == 1``, which Spark pre-limits on every input partition, so even an id
holding a large share of the rows sends at most one row per partition. Outcome counts
never join rows back to survivors: each count is a sum of signed per-row and per-survivor
contributions (``duplicate = remaining rows - survivors``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.dates import REVIEW_DATES, parse_date
from kestrel.functions.money import money_outcome, parse_money
from kestrel.functions.numeric import div_half_up, half_up_sql, money_mean, percent_change, percent_loss
from kestrel.operators.cleaning import dedup_by_key, delete_where, drop_null_rows, recode_expr
from kestrel.operators.numbering import number_rows_balanced, running_count_balanced
from kestrel.operators.profiling import pivot_count, value_counts
from kestrel.operators.ranking import top_n

# Region typo corrections, applied on exact match only.
REGION_CORRECTIONS = {"brookln": "Brooklyn", "manhatan": "Manhattan"}

# Review years from this one on are treated as bad data and removed after loading.
CUTOFF_YEAR = 2024

# Report order of the quality metrics.
QUALITY_METRICS = ["duplicate", "null_location", "null_amount", "future_date", "loaded"]

PARSED_COLUMNS = ["id", "price", "service_fee", "last_review", "neighbourhood_group"]
RAW_KEEP = ["price", "service_fee", "last_review", "neighbourhood_group"]


def survivor_order(prefix: str = "") -> list[Column]:
    """Survivor order on parsed values: price, fee, review date, region."""
    return [F.col(prefix + c) for c in ("price", "service_fee", "last_review", "neighbourhood_group")]


def parse_listing_values(raw: DataFrame, corrections: Mapping[str, str] = REGION_CORRECTIONS) -> DataFrame:
    """Every raw row with parsed price, fee, review date and corrected region; id stays text."""
    return raw.select(
        F.col("id"),
        parse_money("price").alias("price"),
        parse_money("service_fee").alias("service_fee"),
        parse_date("last_review").alias("last_review"),
        recode_expr("neighbourhood_group", corrections).alias("neighbourhood_group"),
    )


ROW_ID = "row_uid"


def parsed_rows(
    raw: DataFrame, corrections: Mapping[str, str] = REGION_CORRECTIONS, date_formats: Sequence[str] = REVIEW_DATES
) -> DataFrame:
    """Parsed columns next to the raw text they came from (``raw_*``) and the early outcome.

    ``row_uid`` identifies each raw row (input partition and position, stable for the same
    input files), so a chosen survivor can be told apart from its identical copies.
    """
    parsed = raw.select(
        F.monotonically_increasing_id().alias(ROW_ID),
        F.col("id"),
        *[F.col(c).alias("raw_" + c) for c in RAW_KEEP],
        parse_money("price").alias("price"),
        parse_money("service_fee").alias("service_fee"),
        parse_date("last_review", date_formats).alias("last_review"),
        recode_expr("neighbourhood_group", corrections).alias("neighbourhood_group"),
    )
    early = F.when(F.col("price").isNull() | F.col("service_fee").isNull(), F.lit("null_amount")).when(
        F.col("neighbourhood_group").isNull(), F.lit("null_location")
    )
    return parsed.withColumn("early", early)


def _survivors(tagged: DataFrame) -> DataFrame:
    """One row per id among rows that passed the early rules: the first in survivor order.

    Raw text breaks ties between rows with equal parsed values, so the choice is repeatable.
    """
    remaining = drop_null_rows(tagged, ["price", "service_fee", "neighbourhood_group"])
    order = survivor_order() + [F.col("raw_" + c) for c in RAW_KEEP] + [F.col(ROW_ID)]
    return dedup_by_key(remaining, ["id"], order)


def _is_future(cutoff_year: int) -> Column:
    return F.coalesce(F.year("last_review") >= F.lit(cutoff_year), F.lit(False))


class ListingsCleaning:
    """The cleaning pipeline over one raw table, exposing each of its results lazily.

    Rows that ``parsed_rows`` has already made, and that were kept, are taken as they are.
    """

    def __init__(
        self,
        raw: DataFrame,
        corrections: Mapping[str, str] = REGION_CORRECTIONS,
        cutoff_year: int = CUTOFF_YEAR,
        date_formats: Sequence[str] = REVIEW_DATES,
    ):
        self.cutoff_year = cutoff_year
        self.tagged = raw if ROW_ID in raw.columns else parsed_rows(raw, corrections, date_formats)
        self.survivors = _survivors(self.tagged)

    def materialize_rows(self, path: str) -> "ListingsCleaning":
        """Write the parsed rows with their row ids once, at ``path``, and derive everything from there.

        Row ids come from the position in the input's splits, which depend on how many cores
        read it. Once written, they are the same for every output. ``path`` must be a new folder
        on storage every executor can read.
        """
        self.tagged.write.mode("errorifexists").parquet(path)
        self.tagged = self.tagged.sparkSession.read.schema(self.tagged.schema).parquet(path)
        self.survivors = _survivors(self.tagged)
        return self

    def materialize_survivors(self, path: str) -> "ListingsCleaning":
        """Write the survivors once as Parquet at ``path`` and read them from there.

        Jobs that produce several outputs (table, quarantine, quality report) then pay for
        the per-id shuffle once instead of once per output, and every output sees the same
        survivors. ``path`` must be a new folder on storage every executor can read.
        """
        self.survivors.write.mode("errorifexists").parquet(path)
        self.survivors = self.survivors.sparkSession.read.schema(self.survivors.schema).parquet(path)
        return self

    def listings(self) -> DataFrame:
        """The production table: one row per loaded id, id as a 64-bit integer."""
        kept = delete_where(self.survivors, F.year("last_review") >= F.lit(self.cutoff_year))
        return kept.select(
            F.col("id").try_cast("bigint").alias("id"),
            "price",
            "service_fee",
            "last_review",
            "neighbourhood_group",
        )

    def _contributions(self, keys: list[Column]) -> DataFrame:
        """Signed per-outcome counts by ``keys``; summing them gives each outcome's rows."""
        t = self.tagged
        row_side = t.groupBy(*keys).agg(
            F.count_if(F.col("early") == "null_amount").alias("null_amount"),
            F.count_if(F.col("early") == "null_location").alias("null_location"),
            F.count_if(F.col("early").isNull()).alias("duplicate"),
            F.lit(0).cast("bigint").alias("future_date"),
            F.lit(0).cast("bigint").alias("loaded"),
        )
        future = _is_future(self.cutoff_year)
        survivor_side = self.survivors.groupBy(*keys).agg(
            F.lit(0).cast("bigint").alias("null_amount"),
            F.lit(0).cast("bigint").alias("null_location"),
            (-F.count(F.lit(1))).alias("duplicate"),
            F.count_if(future).alias("future_date"),
            F.count_if(~future).alias("loaded"),
        )
        return row_side.unionByName(survivor_side)

    def quality_report(self) -> DataFrame:
        """Five rows (metric, value): raw rows per outcome, 0 when none; they sum to the raw count."""
        contrib = self._contributions([])
        totals = contrib.agg(*[F.sum(m).cast("bigint").alias(m) for m in QUALITY_METRICS])
        return totals.unpivot([], QUALITY_METRICS, "metric", "value")

    def quality_report_by_region(self) -> DataFrame:
        """Raw rows per (corrected region, outcome), only where at least one row has it."""
        contrib = self._contributions([F.col("neighbourhood_group").alias("region")])
        totals = contrib.groupBy("region").agg(*[F.sum(m).cast("bigint").alias(m) for m in QUALITY_METRICS])
        long = totals.unpivot(["region"], QUALITY_METRICS, "metric", "value")
        return long.filter(F.col("value") > 0)

    def rejects(self) -> DataFrame:
        """Every raw row that is not loaded, as raw text, with its outcome.

        Duplicates are the remaining rows whose row id is not a survivor's: an anti-join on
        a unique id, so many identical copies of one row spread evenly over tasks.
        """
        raw_cols = [F.col("id")] + [F.col("raw_" + c).alias(c) for c in RAW_KEEP]
        early = self.tagged.filter(F.col("early").isNotNull()).select(*raw_cols, F.col("early").alias("outcome"))
        remaining = self.tagged.filter(F.col("early").isNull())
        chosen = self.survivors.select(ROW_ID)
        dupes = remaining.join(chosen, ROW_ID, "left_anti").select(*raw_cols, F.lit("duplicate").alias("outcome"))
        future = self.survivors.filter(_is_future(self.cutoff_year)).select(*raw_cols, F.lit("future_date").alias("outcome"))
        return early.unionByName(dupes).unionByName(future)


def clean_listings(raw: DataFrame, corrections: Mapping[str, str] = REGION_CORRECTIONS, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """The typed production listings table (see the module docstring for the rules)."""
    return ListingsCleaning(raw, corrections, cutoff_year).listings()


def outcomes_by_id(raw: DataFrame, corrections: Mapping[str, str] = REGION_CORRECTIONS) -> DataFrame:
    """For each id: its survivor's parsed values (NULL without one) and its rows per early outcome.

    One grouped aggregation, so ``raw`` may be a stream, and is read only once.
    """
    amount_missing = F.col("price").isNull() | F.col("service_fee").isNull()
    location_missing = ~amount_missing & F.col("neighbourhood_group").isNull()
    remaining = ~amount_missing & ~location_missing
    # structs compare field by field with NULL first, so a flag before each value puts NULLs last
    values = PARSED_COLUMNS[1:]
    candidate = F.struct(*[x for c in values for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    return (
        parse_listing_values(raw, corrections)
        .groupBy("id")
        .agg(
            F.min(F.when(remaining, candidate)).alias("survivor"),
            F.count_if(amount_missing).alias("null_amount"),
            F.count_if(location_missing).alias("null_location"),
            F.count_if(remaining).alias("remaining"),
        )
        .select("id", *[F.col(f"survivor.{c}").alias(c) for c in values], "null_amount", "null_location", "remaining")
    )


def survivor_outcome(cutoff_year: int = CUTOFF_YEAR) -> Column:
    """The outcome of an id's survivor; NULL for an id without one."""
    return F.when(F.col("remaining") > 0, F.when(_is_future(cutoff_year), "future_date").otherwise("loaded"))


def outcome_totals(outcomes: DataFrame, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Five (metric, value) rows: the rows per outcome over the ids of ``outcomes_by_id``."""
    outcome = survivor_outcome(cutoff_year)
    counts = {
        "null_amount": F.sum("null_amount"),
        "null_location": F.sum("null_location"),
        "duplicate": F.sum(F.greatest(F.col("remaining") - 1, F.lit(0))),
        "future_date": F.count_if(outcome == "future_date"),
        "loaded": F.count_if(outcome == "loaded"),
    }
    totals = outcomes.agg(*[F.coalesce(counts[m], F.lit(0)).cast("bigint").alias(m) for m in QUALITY_METRICS])
    return totals.unpivot([], QUALITY_METRICS, "metric", "value")


def quality_report(raw: DataFrame, corrections: Mapping[str, str] = REGION_CORRECTIONS, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Rows removed per reason and rows loaded; the values sum to the raw row count."""
    return outcome_totals(outcomes_by_id(raw, corrections), cutoff_year)


# ---------------------------------------------------------------------------------------
# steps of the cleaning shown on their own
# ---------------------------------------------------------------------------------------


def dedup_listings_by_id(parsed: DataFrame) -> DataFrame:
    """One whole parsed row per id: the first in survivor order (parse_listing_values input)."""
    return dedup_by_key(parsed, ["id"], survivor_order()).select(*PARSED_COLUMNS)


def listing_row_numbers(parsed: DataFrame) -> DataFrame:
    """Every parsed row numbered 1..n within its id in survivor order.

    Numbering is range-partitioned (``number_rows_balanced``), so an id repeated across a
    large share of the rows is numbered by several tasks instead of one.
    """
    return number_rows_balanced(parsed, "id", survivor_order(), "row_num").select(*PARSED_COLUMNS, "row_num")


def region_value_counts(raw: DataFrame) -> DataFrame:
    """Raw rows per exact region text, NULL first."""
    return value_counts(raw.select(F.col("neighbourhood_group").alias("region")), "region", "row_count")


def region_recode_audit(raw: DataFrame, corrections: Mapping[str, str] = REGION_CORRECTIONS) -> DataFrame:
    """What each raw region text becomes, over rows whose price and fee both parse."""
    ok = parse_money("price").isNotNull() & parse_money("service_fee").isNotNull()
    grouped = raw.filter(ok).groupBy(F.col("neighbourhood_group").alias("raw_region")).agg(F.count(F.lit(1)).alias("row_count"))
    return grouped.select("raw_region", recode_expr("raw_region", corrections).alias("recoded"), "row_count")


def host_listing_counts(raw: DataFrame, min_listings: int = 2) -> DataFrame:
    """Hosts with at least ``min_listings`` distinct raw listing ids, and their raw rows."""
    per_host_id = raw.filter(F.col("host_id").isNotNull()).groupBy("host_id", "id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_host_id.groupBy("host_id")
        .agg(F.count(F.lit(1)).alias("listings"), F.sum("rows").alias("row_count"))
        .filter(F.col("listings") >= min_listings)
    )


def host_region_spread(raw: DataFrame, min_regions: int = 2, corrections: Mapping[str, str] = REGION_CORRECTIONS) -> DataFrame:
    """Hosts whose distinct raw listing ids lie in at least ``min_regions`` corrected regions.

    Region NULLs are ignored. Pairs are folded per (host, region, id) first, so the distinct
    counts are plain counts over pre-aggregated rows.
    """
    region = recode_expr("neighbourhood_group", corrections).alias("region")
    pairs = (
        raw.filter(F.col("host_id").isNotNull())
        .select("host_id", "id", region)
        .filter(F.col("region").isNotNull())
        .groupBy("host_id", "region", "id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_region = pairs.groupBy("host_id", "region").agg(F.count(F.lit(1)).alias("ids"))
    return (
        per_region.groupBy("host_id")
        .agg(F.count(F.lit(1)).alias("regions"), F.sum("ids").alias("region_listings"))
        .filter(F.col("regions") >= min_regions)
    )


def last_review_format_profile(raw: DataFrame) -> DataFrame:
    """Raw rows per review-date format class."""
    from kestrel.functions.dates import date_format_class

    return raw.groupBy(date_format_class("last_review").alias("format_class")).agg(F.count(F.lit(1)).alias("row_count"))


def money_text_profile(raw: DataFrame) -> DataFrame:
    """Per money column: rows whose text is NULL, parses, or is junk."""
    pairs = F.array(
        F.struct(F.lit("price").alias("column_name"), money_outcome("price").alias("outcome")),
        F.struct(F.lit("service_fee").alias("column_name"), money_outcome("service_fee").alias("outcome")),
    )
    return (
        raw.select(F.inline(pairs))
        .groupBy("column_name", "outcome")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


# ---------------------------------------------------------------------------------------
# reports over the production listings table
# ---------------------------------------------------------------------------------------


def region_stats(listings: DataFrame) -> DataFrame:
    """Per region: count, exact mean, cheapest, dearest and total price; by mean descending."""
    stats = (
        listings.groupBy(F.col("neighbourhood_group").alias("region"))
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            money_mean("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum("price").cast("decimal(15,2)").alias("market_volume"),
        )
    )
    return stats.orderBy(F.col("avg_price").desc_nulls_last())


def yearly_trend(listings: DataFrame) -> DataFrame:
    """Per region and review year: listings and exact mean price; newest year first."""
    trend = (
        listings.filter(F.col("last_review").isNotNull())
        .groupBy(F.col("neighbourhood_group").alias("region"), F.year("last_review").alias("review_year"))
        .agg(F.count(F.lit(1)).alias("listing_count"), money_mean("price").alias("avg_price"))
    )
    return trend.orderBy(F.col("review_year").desc_nulls_last())


def period_loss(listings: DataFrame, base_year: int = 2019, compare_year: int = 2020) -> DataFrame:
    """Per region: listings reviewed in each of two years and the percentage lost between them."""
    base, cmp_ = f"count_{base_year}", f"count_{compare_year}"
    counts = pivot_count(
        listings.select(F.col("neighbourhood_group").alias("region"), F.year("last_review").alias("y")),
        ["region"],
        "y",
        [base_year, compare_year],
        [base, cmp_],
    )
    return counts.withColumn("loss_pct", percent_loss(base, cmp_, 2, 10)).orderBy(F.col("loss_pct").desc_nulls_last())


def yoy_listing_count_by_region(trend: DataFrame) -> DataFrame:
    """Change in listings per region from the previous review year (``yearly_trend`` input)."""
    cur = trend.select("region", "review_year", "listing_count")
    prev = cur.select(
        F.col("region").alias("p_region"),
        (F.col("review_year") + 1).alias("p_year"),
        F.col("listing_count").alias("p_count"),
    )
    joined = cur.join(prev, cur["region"].eqNullSafe(prev["p_region"]) & (cur["review_year"] == prev["p_year"]), "left")
    prev_count = F.coalesce(F.col("p_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "region",
        "review_year",
        "listing_count",
        prev_count.alias("prev_count"),
        percent_change("listing_count", prev_count, 2, 12).alias("change_pct"),
    )


# Nightly price bands: (label, lower bound inclusive); each band runs to the next bound.
PRICE_BANDS = [("under_100", None), ("100_249", 100), ("250_499", 250), ("500_999", 500), ("1000_plus", 1000)]


def price_band(col: str = "price") -> Column:
    c = F.col(col)
    expr = None
    for label, lower in reversed(PRICE_BANDS):
        if lower is None:
            expr = expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
        else:
            cond = c >= F.lit(lower)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(c.isNotNull(), expr)


def region_price_bands(listings: DataFrame) -> DataFrame:
    """Listings per region and nightly price band."""
    return listings.groupBy(F.col("neighbourhood_group").alias("region"), price_band().alias("price_band")).agg(
        F.count(F.lit(1)).alias("listing_count")
    )


def region_fee_ratio(listings: DataFrame) -> DataFrame:
    """Per region: listings, total fee, total price and fee / price to four places."""
    grouped = listings.groupBy(F.col("neighbourhood_group").alias("region")).agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.sum("service_fee").alias("total_fee"),
        F.sum("price").alias("total_price"),
    )
    return grouped.withColumn("fee_ratio", div_half_up("total_fee", "total_price", 4, 10))


def top_listings_by_price(listings: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most expensive listings, ties by id, ranked from 1."""
    ranked = top_n(listings, n, [F.col("price").desc_nulls_last(), F.col("id").asc()])
    return ranked.select(F.col("rank").cast("int"), "id", "price", "neighbourhood_group", "last_review")


def listing_vs_region_year_mean(listings: DataFrame, trend: DataFrame) -> DataFrame:
    """Each dated listing's price against the mean of its region and review year."""
    t = trend.select(F.col("region"), F.col("review_year"), F.col("avg_price"))
    dated = listings.filter(F.col("last_review").isNotNull()).select(
        "id", F.col("neighbourhood_group").alias("region"), F.year("last_review").alias("review_year"), "price"
    )
    joined = dated.join(t, ["region", "review_year"])
    return joined.select(
        "id", "region", "review_year", "price", "avg_price", (F.col("price") - F.col("avg_price")).cast("decimal(11,2)").alias("diff")
    )


def approx_price_quantiles_by_region(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and sketch-based median and 90th percentile price per region.

    ``percentile_approx`` keeps a bounded summary per group and returns prices that occur
    in the data, with rank error at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        listings.groupBy(F.col("neighbourhood_group").alias("region"))
        .agg(F.count(F.lit(1)).alias("listing_count"), q.alias("q"))
        .select("region", "listing_count", F.col("q")[0].alias("p50_price"), F.col("q")[1].alias("p90_price"))
    )


def median_price_by_region(listings: DataFrame) -> DataFrame:
    """Exact median price per region (mean of the two middle prices, half up, for even counts).

    Prices are first folded into a per-region histogram of distinct values (partially
    aggregated), and each histogram row gets the last position it covers from a balanced
    running count, so even a region with most of the rows and many distinct prices is
    spread over several tasks. The middle positions then pick their prices with a plain
    aggregation.
    """
    region = F.col("neighbourhood_group").alias("region")
    hist = listings.filter(F.col("price").isNotNull()).groupBy(region, "price").agg(F.count(F.lit(1)).alias("c"))
    covered = running_count_balanced(hist, "region", ["price"], "upto", weight="c")
    sizes = listings.groupBy(region).agg(F.count(F.lit(1)).alias("listing_count"), F.count("price").alias("n"))
    located = covered.join(sizes, covered["region"].eqNullSafe(sizes["region"])).drop(sizes["region"])
    start = F.col("upto") - F.col("c") + 1
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1
    picked = located.groupBy("region").agg(
        F.max(F.when((start <= lo_pos) & (F.col("upto") >= lo_pos), F.col("price"))).alias("lo"),
        F.max(F.when((start <= hi_pos) & (F.col("upto") >= hi_pos), F.col("price"))).alias("hi"),
    )
    median = div_half_up(F.col("lo") + F.col("hi"), F.lit(2), 2, 10)
    return sizes.join(picked, sizes["region"].eqNullSafe(picked["region"]), "left").select(
        sizes["region"], "listing_count", median.alias("median_price")
    )



def _price_positions(listings: DataFrame) -> DataFrame:
    """Per-region price histogram with the last position each price covers (balanced)."""
    region = F.col("neighbourhood_group").alias("region")
    hist = listings.filter(F.col("price").isNotNull()).groupBy(region, "price").agg(F.count(F.lit(1)).alias("c"))
    return running_count_balanced(hist, "region", ["price"], "upto", weight="c")


def region_price_quartiles(listings: DataFrame) -> DataFrame:
    """Exact nearest-rank quartiles per region: q1 at position ceil(n/4), q3 at ceil(3n/4)."""
    covered = _price_positions(listings)
    sizes = covered.groupBy("region").agg(F.max("upto").alias("n"))
    located = covered.join(sizes, covered["region"].eqNullSafe(sizes["region"])).drop(sizes["region"])
    start = F.col("upto") - F.col("c") + 1
    q1_pos = F.ceil(F.col("n") / 4)
    q3_pos = F.ceil(F.col("n") * 3 / 4)
    return located.groupBy("region").agg(
        F.max(F.when((start <= q1_pos) & (F.col("upto") >= q1_pos), F.col("price"))).alias("q1"),
        F.max(F.when((start <= q3_pos) & (F.col("upto") >= q3_pos), F.col("price"))).alias("q3"),
    )


def listing_price_outliers(listings: DataFrame, k: float = 1.5) -> DataFrame:
    """Listings priced below q1 - k*IQR or above q3 + k*IQR of their region, for review.

    Quartiles are exact (``region_price_quartiles``); the fences are one row per region,
    joined by region and left to adaptive execution to broadcast by size.
    """
    factor = F.lit(str(k)).cast("decimal(10,4)")
    q = region_price_quartiles(listings)
    fences = q.select(
        F.col("region").alias("f_region"),
        "q1",
        "q3",
        (F.col("q1") - factor * (F.col("q3") - F.col("q1"))).alias("low"),
        (F.col("q3") + factor * (F.col("q3") - F.col("q1"))).alias("high"),
    )
    l = listings.select("id", F.col("neighbourhood_group").alias("region"), "price").filter(F.col("price").isNotNull())
    joined = l.join(fences, l["region"].eqNullSafe(fences["f_region"]))
    side = F.when(F.col("price") < F.col("low"), F.lit("low")).when(F.col("price") > F.col("high"), F.lit("high"))
    return joined.select("id", "region", "price", "q1", "q3", side.alias("side")).filter(F.col("side").isNotNull())

# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each step and report returns, over a view
# named ``raw_listings``. Tests run it next to the Spark plans and compare the rows.
# ---------------------------------------------------------------------------------------

_PARSED_CTE = r"""
WITH m AS (
  SELECT *,
         trim(replace(replace(price, '$', ''), ',', ''), ' ') AS p_txt,
         trim(replace(replace(service_fee, '$', ''), ',', ''), ' ') AS f_txt,
         trim(last_review, ' ') AS d_txt
  FROM raw_listings
), parsed AS (
  SELECT id, price AS raw_price, service_fee AS raw_service_fee, last_review AS raw_last_review,
         neighbourhood_group AS raw_neighbourhood_group,
         CASE WHEN regexp_full_match(p_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(p_txt AS DECIMAL(10,2)) END AS price,
         CASE WHEN regexp_full_match(f_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(f_txt AS DECIMAL(10,2)) END AS service_fee,
         CASE WHEN regexp_full_match(d_txt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND CAST(regexp_extract(d_txt, '/([0-9]{4})$', 1) AS INTEGER) >= 1
              THEN TRY_CAST(regexp_extract(d_txt, '/([0-9]{4})$', 1) || '-' || lpad(regexp_extract(d_txt, '^([0-9]{1,2})/', 1), 2, '0')
                            || '-' || lpad(regexp_extract(d_txt, '/([0-9]{1,2})/', 1), 2, '0') AS DATE)
              WHEN regexp_full_match(d_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND CAST(left(d_txt, 4) AS INTEGER) >= 1
              THEN TRY_CAST(d_txt AS DATE) END AS last_review,
         CASE neighbourhood_group WHEN 'brookln' THEN 'Brooklyn' WHEN 'manhatan' THEN 'Manhattan'
              ELSE neighbourhood_group END AS neighbourhood_group
  FROM m
), tagged AS (
  SELECT *, CASE WHEN price IS NULL OR service_fee IS NULL THEN 'null_amount'
                 WHEN neighbourhood_group IS NULL THEN 'null_location' END AS early
  FROM parsed
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY price ASC NULLS LAST, service_fee ASC NULLS LAST,
             last_review ASC NULLS LAST, neighbourhood_group ASC NULLS LAST, raw_price ASC NULLS LAST,
             raw_service_fee ASC NULLS LAST, raw_last_review ASC NULLS LAST, raw_neighbourhood_group ASC NULLS LAST) AS rn
  FROM tagged WHERE early IS NULL
), outcomes AS (
  SELECT id, raw_price, raw_service_fee, raw_last_review, raw_neighbourhood_group, neighbourhood_group, early AS outcome FROM tagged WHERE early IS NOT NULL
  UNION ALL
  SELECT id, raw_price, raw_service_fee, raw_last_review, raw_neighbourhood_group, neighbourhood_group,
         CASE WHEN rn > 1 THEN 'duplicate' WHEN year(last_review) >= 2024 THEN 'future_date' ELSE 'loaded' END
  FROM numbered
), listings AS (
  SELECT CAST(id AS BIGINT) AS id, price, service_fee, last_review, neighbourhood_group
  FROM numbered WHERE rn = 1 AND NOT coalesce(year(last_review) >= 2024, false)
)
"""


_half_up_sql = half_up_sql


PARSE_LISTING_VALUES_SQL = _PARSED_CTE + "SELECT id, price, service_fee, last_review, neighbourhood_group FROM parsed"

CLEAN_LISTINGS_SQL = _PARSED_CTE + "SELECT * FROM listings"

QUALITY_REPORT_SQL = (
    _PARSED_CTE
    + """
SELECT m.metric, CAST(count(o.outcome) AS BIGINT) AS value
FROM (VALUES ('duplicate'), ('null_location'), ('null_amount'), ('future_date'), ('loaded')) m(metric)
LEFT JOIN outcomes o ON o.outcome = m.metric
GROUP BY 1
"""
)

QUALITY_REPORT_BY_REGION_SQL = _PARSED_CTE + "SELECT neighbourhood_group AS region, outcome AS metric, count(*) AS value FROM outcomes GROUP BY 1, 2"

LISTING_REJECTS_SQL = (
    _PARSED_CTE
    + """
SELECT id, raw_price AS price, raw_service_fee AS service_fee, raw_last_review AS last_review,
       raw_neighbourhood_group AS neighbourhood_group, outcome
FROM outcomes WHERE outcome <> 'loaded'
"""
)

DEDUP_LISTINGS_BY_ID_SQL = (
    _PARSED_CTE
    + """
SELECT id, price, service_fee, last_review, neighbourhood_group FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY price ASC NULLS LAST, service_fee ASC NULLS LAST,
                               last_review ASC NULLS LAST, neighbourhood_group ASC NULLS LAST) AS k
  FROM parsed) WHERE k = 1
"""
)

LISTING_ROW_NUMBERS_SQL = (
    _PARSED_CTE
    + """
SELECT id, price, service_fee, last_review, neighbourhood_group,
       CAST(row_number() OVER (PARTITION BY id ORDER BY price ASC NULLS LAST, service_fee ASC NULLS LAST,
                               last_review ASC NULLS LAST, neighbourhood_group ASC NULLS LAST) AS INTEGER) AS row_num
FROM parsed
"""
)

REGION_STATS_SQL = (
    _PARSED_CTE
    + f"""
SELECT neighbourhood_group AS region, count(*) AS listing_count,
       CAST({_half_up_sql("sum(price)", "count(price)", 2)} AS DECIMAL(10,2)) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, CAST(sum(price) AS DECIMAL(15,2)) AS market_volume
FROM listings GROUP BY 1
"""
)

YEARLY_TREND_SQL = (
    _PARSED_CTE
    + f"""
SELECT neighbourhood_group AS region, CAST(year(last_review) AS INTEGER) AS review_year, count(*) AS listing_count,
       CAST({_half_up_sql("sum(price)", "count(price)", 2)} AS DECIMAL(10,2)) AS avg_price
FROM listings WHERE last_review IS NOT NULL GROUP BY 1, 2
"""
)

PERIOD_LOSS_SQL = (
    _PARSED_CTE
    + f"""
, p AS (
  SELECT neighbourhood_group AS region,
         count(*) FILTER (WHERE year(last_review) = 2019) AS count_2019,
         count(*) FILTER (WHERE year(last_review) = 2020) AS count_2020
  FROM listings WHERE year(last_review) IN (2019, 2020) GROUP BY 1
)
SELECT region, count_2019, count_2020,
       CAST({_half_up_sql("(count_2019 - count_2020) * 100", "count_2019", 2)} AS DECIMAL(10,2)) AS loss_pct
FROM p
"""
)

YOY_LISTING_COUNT_BY_REGION_SQL = (
    _PARSED_CTE
    + f"""
, t AS (
  SELECT neighbourhood_group AS region, CAST(year(last_review) AS INTEGER) AS review_year, count(*) AS listing_count
  FROM listings WHERE last_review IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT a.region, a.review_year, a.listing_count, coalesce(b.listing_count, 0) AS prev_count
  FROM t a LEFT JOIN t b ON a.region IS NOT DISTINCT FROM b.region AND b.review_year = a.review_year - 1
)
SELECT region, review_year, listing_count, prev_count,
       CAST({_half_up_sql("(listing_count - prev_count) * 100", "prev_count", 2)} AS DECIMAL(12,2)) AS change_pct
FROM j
"""
)

REGION_PRICE_BANDS_SQL = (
    _PARSED_CTE
    + """
SELECT neighbourhood_group AS region,
       CASE WHEN price >= 1000 THEN '1000_plus' WHEN price >= 500 THEN '500_999' WHEN price >= 250 THEN '250_499'
            WHEN price >= 100 THEN '100_249' ELSE 'under_100' END AS price_band,
       count(*) AS listing_count
FROM listings GROUP BY 1, 2
"""
)

REGION_FEE_RATIO_SQL = (
    _PARSED_CTE
    + f"""
, g AS (SELECT neighbourhood_group AS region, count(*) AS listing_count, sum(service_fee) AS total_fee, sum(price) AS total_price
        FROM listings GROUP BY 1)
SELECT region, listing_count, CAST(total_fee AS DECIMAL(20,2)) AS total_fee, CAST(total_price AS DECIMAL(20,2)) AS total_price,
       CAST({_half_up_sql("total_fee", "total_price", 4)} AS DECIMAL(10,4)) AS fee_ratio
FROM g
"""
)

TOP_LISTINGS_BY_PRICE_SQL = (
    _PARSED_CTE
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, id ASC) AS INTEGER) AS rank, id, price,
         neighbourhood_group, last_review
  FROM listings) WHERE rank <= 100
"""
)

LISTING_VS_REGION_YEAR_MEAN_SQL = (
    _PARSED_CTE
    + f"""
, t AS (
  SELECT neighbourhood_group AS region, CAST(year(last_review) AS INTEGER) AS review_year,
         CAST({_half_up_sql("sum(price)", "count(price)", 2)} AS DECIMAL(10,2)) AS avg_price
  FROM listings WHERE last_review IS NOT NULL GROUP BY 1, 2
)
SELECT l.id, t.region, t.review_year, l.price, t.avg_price, CAST(l.price - t.avg_price AS DECIMAL(11,2)) AS diff
FROM listings l JOIN t ON l.neighbourhood_group = t.region AND CAST(year(l.last_review) AS INTEGER) = t.review_year
"""
)

MEDIAN_PRICE_BY_REGION_SQL = (
    _PARSED_CTE
    + f"""
, r AS (
  SELECT neighbourhood_group AS region, price,
         row_number() OVER (PARTITION BY neighbourhood_group ORDER BY price) AS k,
         count(*) OVER (PARTITION BY neighbourhood_group) AS n
  FROM listings
), s AS (
  SELECT region, any_value(n) AS n,
         sum(price) FILTER (WHERE k = (n + 1) // 2 OR k = n // 2 + 1) AS two,
         count(*) FILTER (WHERE k = (n + 1) // 2 OR k = n // 2 + 1) AS m
  FROM r GROUP BY 1
)
SELECT region, n AS listing_count,
       CAST({_half_up_sql("two", "m", 2)} AS DECIMAL(10,2)) AS median_price
FROM s
"""
)

LISTING_KEY_CHECK_SQL = (
    _PARSED_CTE
    + """
SELECT id, count(*) AS row_count FROM listings GROUP BY 1 HAVING count(*) > 1 OR id IS NULL
"""
)

REGION_VALUE_COUNTS_SQL = "SELECT neighbourhood_group AS region, count(*) AS row_count FROM raw_listings GROUP BY 1"

DUPLICATE_LISTING_IDS_SQL = "SELECT id, count(*) AS repeat_count FROM raw_listings GROUP BY 1 HAVING count(*) > 1"

HOST_LISTING_COUNTS_SQL = """
SELECT host_id, count(DISTINCT id) AS listings, count(*) AS row_count
FROM raw_listings WHERE host_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

REGION_RECODE_AUDIT_SQL = (
    _PARSED_CTE
    + """
SELECT raw_neighbourhood_group AS raw_region, any_value(neighbourhood_group) AS recoded, count(*) AS row_count
FROM parsed WHERE price IS NOT NULL AND service_fee IS NOT NULL GROUP BY 1
"""
)

MONEY_TEXT_PROFILE_SQL = (
    _PARSED_CTE
    + """
SELECT 'price' AS column_name,
       CASE WHEN raw_price IS NULL THEN 'null' WHEN price IS NOT NULL THEN 'parsed' ELSE 'junk' END AS outcome,
       count(*) AS row_count FROM parsed GROUP BY 1, 2
UNION ALL
SELECT 'service_fee',
       CASE WHEN raw_service_fee IS NULL THEN 'null' WHEN service_fee IS NOT NULL THEN 'parsed' ELSE 'junk' END,
       count(*) FROM parsed GROUP BY 1, 2
"""
)

LAST_REVIEW_FORMAT_PROFILE_SQL = r"""
WITH t AS (SELECT last_review AS raw, trim(last_review, ' ') AS d FROM raw_listings),
c AS (
  SELECT raw, d,
         regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AS mf,
         regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS iso
  FROM t
), v AS (
  SELECT *,
         CASE WHEN mf THEN CAST(regexp_extract(d, '/([0-9]{4})$', 1) AS INTEGER) >= 1 AND
                   TRY_CAST(regexp_extract(d, '/([0-9]{4})$', 1) || '-' || lpad(regexp_extract(d, '^([0-9]{1,2})/', 1), 2, '0')
                            || '-' || lpad(regexp_extract(d, '/([0-9]{1,2})/', 1), 2, '0') AS DATE) IS NOT NULL
              WHEN iso THEN CAST(left(d, 4) AS INTEGER) >= 1 AND TRY_CAST(d AS DATE) IS NOT NULL
              ELSE false END AS real_day
  FROM c
)
SELECT CASE WHEN raw IS NULL THEN 'null' WHEN d = '' THEN 'empty'
            WHEN mf AND real_day THEN 'month_first' WHEN iso AND real_day THEN 'iso'
            WHEN mf OR iso THEN 'invalid_day' ELSE 'other' END AS format_class,
       count(*) AS row_count
FROM v GROUP BY 1
"""

HOST_REGION_SPREAD_SQL = """
WITH r AS (
  SELECT host_id, id, CASE neighbourhood_group WHEN 'brookln' THEN 'Brooklyn' WHEN 'manhatan' THEN 'Manhattan'
                           ELSE neighbourhood_group END AS region
  FROM raw_listings WHERE host_id IS NOT NULL
)
SELECT host_id, count(DISTINCT region) AS regions, count(DISTINCT (region, id)) AS region_listings
FROM r WHERE region IS NOT NULL GROUP BY 1 HAVING count(DISTINCT region) >= 2
"""

LISTING_PRICE_OUTLIERS_SQL = (
    _PARSED_CTE
    + """
, r AS (
  SELECT neighbourhood_group AS region, price,
         row_number() OVER (PARTITION BY neighbourhood_group ORDER BY price) AS k,
         count(*) OVER (PARTITION BY neighbourhood_group) AS n
  FROM listings
), q AS (
  SELECT region, max(price) FILTER (WHERE k = CAST(ceil(n / 4) AS BIGINT)) AS q1,
         max(price) FILTER (WHERE k = CAST(ceil(n * 3 / 4) AS BIGINT)) AS q3
  FROM r GROUP BY 1
)
SELECT l.id, q.region, l.price, q.q1, q.q3,
       CASE WHEN l.price < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM listings l JOIN q ON l.neighbourhood_group IS NOT DISTINCT FROM q.region
WHERE l.price < q.q1 - 1.5 * (q.q3 - q.q1) OR l.price > q.q3 + 1.5 * (q.q3 - q.q1)
"""
)
