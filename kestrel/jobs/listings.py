"""Listings jobs: clean the scraped table into ``listings`` and report on it.

``write_listings`` is the load: it stages the production table and the quarantine of
rejected rows, checks that ``id`` is a non-NULL integer held by one row only, and only
then publishes both. A failed check or a stopped run leaves earlier output as it was; a
rerun writes the same tables again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kestrel import schemas
from kestrel.functions.dates import REVIEW_DATES
from kestrel.jobs.common import raw_listings
from kestrel.operators.constraints import assert_no_rows, pk_violations
from kestrel.plans import listings as plan
from kestrel.plans import same_flats
from kestrel.session import new_work_dir, run_concurrently
from kestrel.sources.tables import publish, read_table, stage
from kestrel.sources.views import publish_views, view_row_counts


@dataclass(frozen=True)
class ListingsOutput:
    listings_dir: str
    rejects_dir: str
    quality_dir: str


def write_listings(
    raw: DataFrame, out_dir: str, with_rejects: bool = True, with_quality: bool = True, date_formats: Sequence[str] = REVIEW_DATES
) -> ListingsOutput:
    """Clean ``raw`` and publish ``listings`` (and, unless turned off, ``listing_rejects`` and
    ``quality_report``) under ``out_dir``.

    With several outputs the raw table is read and parsed once, into ``out_dir/_rows``. The
    per-id survivors are computed once and kept as Parquet in ``out_dir/_survivors``;
    the ids of the rows to load are checked there (non-NULL integers, one row each) before
    any output is written, and every output is then derived from the same survivors.
    ``date_formats`` are the forms in which this scrape writes review dates.
    """
    spark = raw.sparkSession
    cleaning = plan.ListingsCleaning(raw, date_formats=date_formats)
    if with_rejects or with_quality:
        cleaning.materialize_rows(f"{out_dir}/_rows")
    cleaning.materialize_survivors(f"{out_dir}/_survivors")
    out = ListingsOutput(f"{out_dir}/listings", f"{out_dir}/listing_rejects", f"{out_dir}/quality_report")
    listings = cleaning.listings()
    assert_no_rows(
        pk_violations(listings.select("id"), ["id"]), "listing ids must be non-NULL integers held by one row each"
    )
    tasks = [lambda: stage(listings, out.listings_dir)]
    if with_rejects:
        tasks.append(lambda: stage(cleaning.rejects(), out.rejects_dir))
    if with_quality:
        tasks.append(lambda: stage(cleaning.quality_report().repartition(1), out.quality_dir))
    for staged in run_concurrently(*tasks):
        publish(spark, staged)
    return out


def _cleaned(spark: SparkSession, data_dir: str, **kwargs) -> ListingsOutput:
    return write_listings(raw_listings(spark, data_dir), new_work_dir(spark, "listings"), **kwargs)


def listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load of the production table alone and return it as written."""
    out = _cleaned(spark, data_dir, with_rejects=False, with_quality=False)
    return read_table(spark, out.listings_dir, schemas.LISTINGS)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full load (listings, quarantine and quality tables); returns the listings table."""
    return read_table(spark, _cleaned(spark, data_dir).listings_dir, schemas.LISTINGS)


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings and return the quarantine: every raw row not loaded, with its reason."""
    return read_table(spark, _cleaned(spark, data_dir, with_quality=False).rejects_dir)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing rows removed per reason and rows loaded; the five values sum to the raw count."""
    return plan.quality_report(raw_listings(spark, data_dir))


def quality_report_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report broken down by corrected region."""
    return plan.ListingsCleaning(raw_listings(spark, data_dir)).quality_report_by_region()


def listing_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key violations of the written listings table (empty when the load is right)."""
    return pk_violations(listings_table(spark, data_dir), ["id"]).select("id", "row_count")


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: listings, exact mean, cheapest, dearest and total price, by mean descending."""
    return plan.region_stats(listings_table(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and review year: listings and exact mean price, newest year first."""
    return plan.yearly_trend(listings_table(spark, data_dir))


def period_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: listings reviewed in 2019 and 2020 and the percentage lost."""
    return plan.period_loss(listings_table(spark, data_dir))


def yoy_listing_count_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in listings per region from the previous review year, in percent."""
    return plan.yoy_listing_count_by_region(plan.yearly_trend(listings_table(spark, data_dir)))


def region_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per region and nightly price band."""
    return plan.region_price_bands(listings_table(spark, data_dir))


def region_fee_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: total fee, total price and fee as a share of price."""
    return plan.region_fee_ratio(listings_table(spark, data_dir))


def top_listings_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most expensive listings, ranked."""
    return plan.top_listings_by_price(listings_table(spark, data_dir))


def listing_vs_region_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dated listing's price against its region-and-year mean price."""
    listings = listings_table(spark, data_dir)
    return plan.listing_vs_region_year_mean(listings, plan.yearly_trend(listings))


def approx_price_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th-percentile price per region."""
    return plan.approx_price_quantiles_by_region(listings_table(spark, data_dir))


def median_price_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median price per region."""
    return plan.median_price_by_region(listings_table(spark, data_dir))


def publish_bi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, then publish the quality report and the three BI reports as named views.

    The BI views read the written listings table and the quality view reads the written
    quality table, so readers never re-run the cleaning.
    """
    out = _cleaned(spark, data_dir, with_rejects=False)
    listings = read_table(spark, out.listings_dir, schemas.LISTINGS)
    names = publish_views(
        {
            "quality_report": read_table(spark, out.quality_dir),
            "region_stats": plan.region_stats(listings),
            "yearly_trend": plan.yearly_trend(listings),
            "period_loss": plan.period_loss(listings),
        }
    )
    return view_row_counts(spark, names)


def parse_listing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw listing row with its parsed price, fee, review date and corrected region."""
    return plan.parse_listing_values(raw_listings(spark, data_dir))


def dedup_listings_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One parsed row per listing id, chosen by the survivor order."""
    return plan.dedup_listings_by_id(plan.parse_listing_values(raw_listings(spark, data_dir)))


def listing_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed row numbered within its id in the survivor order."""
    return plan.listing_row_numbers(plan.parse_listing_values(raw_listings(spark, data_dir)))


def region_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per exact region text, before correction."""
    return plan.region_value_counts(raw_listings(spark, data_dir))


def region_recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each raw region text becomes after the typo corrections, with row counts."""
    return plan.region_recode_audit(raw_listings(spark, data_dir))


def host_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts with two or more distinct raw listing ids, and their raw rows."""
    return plan.host_listing_counts(raw_listings(spark, data_dir))


def duplicate_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing ids held by two or more rows, with how many."""
    from kestrel.operators.profiling import duplicate_keys

    return duplicate_keys(raw_listings(spark, data_dir).select("id"), ["id"], "repeat_count")


def preview_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 100 raw rows of id, price and service fee, to look at the money text."""
    from kestrel.operators.profiling import preview

    return preview(raw_listings(spark, data_dir), 100, ["id", "price", "service_fee"])


def last_review_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review-date text per format class (month-first, ISO, invalid day, ...)."""
    return plan.last_review_format_profile(raw_listings(spark, data_dir))


def money_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per money column: raw values that are NULL, parse as money, or are junk."""
    return plan.money_text_profile(raw_listings(spark, data_dir))


def host_region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts whose distinct raw listing ids lie in two or more corrected regions."""
    return plan.host_region_spread(raw_listings(spark, data_dir))


def listing_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings priced outside 1.5 interquartile ranges of their region, for review."""
    return plan.listing_price_outliers(listings_table(spark, data_dir))


def flats_under_several_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of listing ids that seem to be the same flat, by position and name."""
    return same_flats.flats_under_several_ids(raw_listings(spark, data_dir))
