"""Every report with reference SQL returns the same rows as that SQL, on regular and odd tables."""

import pytest

from kestrel.jobs import commerce as cj
from kestrel.jobs import layouts as lj
from kestrel.jobs import listings as sj
from kestrel.plans import commerce as cp
from kestrel.plans import listings as sp
from tests.compare import assert_same_rows, duck
from tests.conftest import scale_dir

CASES = [
    (cj.revenue_by_state_year, cp.REVENUE_BY_STATE_YEAR_SQL),
    (cj.revenue_for_period, cp.REVENUE_FOR_PERIOD_SQL),
    (cj.revenue_by_state_month, cp.REVENUE_BY_STATE_MONTH_SQL),
    (cj.yoy_revenue_by_state, cp.YOY_REVENUE_BY_STATE_SQL),
    (cj.seller_revenue_by_year, cp.SELLER_REVENUE_BY_YEAR_SQL),
    (cj.top_sellers_by_year, cp.TOP_SELLERS_BY_YEAR_SQL),
    (cj.top_products_by_revenue, cp.TOP_PRODUCTS_BY_REVENUE_SQL),
    (cj.late_delivery_by_state_year, cp.LATE_DELIVERY_BY_STATE_YEAR_SQL),
    (cj.delivery_days_by_state, cp.DELIVERY_DAYS_BY_STATE_SQL),
    (cj.freight_ratio_by_state_year, cp.FREIGHT_RATIO_BY_STATE_YEAR_SQL),
    (cj.avg_order_value_by_state_year, cp.AVG_ORDER_VALUE_BY_STATE_YEAR_SQL),
    (cj.revenue_by_status_year, cp.REVENUE_BY_STATUS_YEAR_SQL),
    (cj.order_lines, cp.ORDER_LINES_SQL),
    (cj.delivery_days_quantiles_by_state, cp.DELIVERY_DAYS_QUANTILES_BY_STATE_SQL),
    (cj.orders_in_transit_by_day, cp.ORDERS_IN_TRANSIT_BY_DAY_SQL),
    (cj.buyer_cohort_retention, cp.BUYER_COHORT_RETENTION_SQL),
    (cj.products_bought_together, cp.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (cj.repeat_buyers, cp.REPEAT_BUYERS_SQL),
    (cj.buyer_lifetime_value, cp.BUYER_LIFETIME_VALUE_SQL),
    (cj.items_per_order_histogram, cp.ITEMS_PER_ORDER_HISTOGRAM_SQL),
    (cj.customers_by_state, cp.CUSTOMERS_BY_STATE_SQL),
    (cj.city_name_counts, cp.CITY_NAME_COUNTS_SQL),
    (cj.order_status_counts, cp.ORDER_STATUS_COUNTS_SQL),
    (cj.status_year_pivot, cp.STATUS_YEAR_PIVOT_SQL),
    (cj.order_timestamp_anomalies, cp.ORDER_TIMESTAMP_ANOMALIES_SQL),
    (cj.orders_without_items, cp.ORDERS_WITHOUT_ITEMS_SQL),
    (cj.customers_without_orders, cp.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (cj.duplicate_item_lines, cp.DUPLICATE_ITEM_LINES_SQL),
    (cj.commerce_row_counts, cp.COMMERCE_ROW_COUNTS_SQL),
    (cj.layout_skip_report, cp.LAYOUT_SKIP_REPORT_SQL),
    (cj.revenue_by_seller_state, cp.REVENUE_BY_SELLER_STATE_SQL),
    (cj.seller_late_delivery, cp.SELLER_LATE_DELIVERY_SQL),
    (cj.monthly_order_funnel, cp.MONTHLY_ORDER_FUNNEL_SQL),
    (sj.host_region_spread, sp.HOST_REGION_SPREAD_SQL),
    (sj.listing_price_outliers, sp.LISTING_PRICE_OUTLIERS_SQL),
    (lj.revenue_for_period_on_layouts, cp.REVENUE_FOR_PERIOD_SQL),
    (lj.amplify_commerce, lj.AMPLIFY_COMMERCE_SQL),
    (lj.amplify_items, lj.AMPLIFY_ITEMS_SQL),
    (lj.restore_original_orders, lj.RESTORE_ORIGINAL_ORDERS_SQL),
    (lj.revenue_by_state_year_amplified, lj.REVENUE_BY_STATE_YEAR_AMPLIFIED_SQL),
    (lj.revenue_for_period_amplified, lj.REVENUE_FOR_PERIOD_AMPLIFIED_SQL),
    (lj.layout_orders_by_date, lj.LAYOUT_ORDERS_BY_DATE_SQL),
    (lj.layout_items_by_order, lj.LAYOUT_ITEMS_BY_ORDER_SQL),
    (sj.parse_listing_values, sp.PARSE_LISTING_VALUES_SQL),
    (sj.clean_listings, sp.CLEAN_LISTINGS_SQL),
    (sj.quality_report, sp.QUALITY_REPORT_SQL),
    (sj.quality_report_by_region, sp.QUALITY_REPORT_BY_REGION_SQL),
    (sj.listing_rejects, sp.LISTING_REJECTS_SQL),
    (sj.dedup_listings_by_id, sp.DEDUP_LISTINGS_BY_ID_SQL),
    (sj.listing_row_numbers, sp.LISTING_ROW_NUMBERS_SQL),
    (sj.region_stats, sp.REGION_STATS_SQL),
    (sj.yearly_trend, sp.YEARLY_TREND_SQL),
    (sj.period_loss, sp.PERIOD_LOSS_SQL),
    (sj.yoy_listing_count_by_region, sp.YOY_LISTING_COUNT_BY_REGION_SQL),
    (sj.region_price_bands, sp.REGION_PRICE_BANDS_SQL),
    (sj.region_fee_ratio, sp.REGION_FEE_RATIO_SQL),
    (sj.top_listings_by_price, sp.TOP_LISTINGS_BY_PRICE_SQL),
    (sj.listing_vs_region_year_mean, sp.LISTING_VS_REGION_YEAR_MEAN_SQL),
    (sj.median_price_by_region, sp.MEDIAN_PRICE_BY_REGION_SQL),
    (sj.listing_key_check, sp.LISTING_KEY_CHECK_SQL),
    (sj.region_value_counts, sp.REGION_VALUE_COUNTS_SQL),
    (sj.duplicate_listing_ids, sp.DUPLICATE_LISTING_IDS_SQL),
    (sj.host_listing_counts, sp.HOST_LISTING_COUNTS_SQL),
    (sj.region_recode_audit, sp.REGION_RECODE_AUDIT_SQL),
    (sj.money_text_profile, sp.MONEY_TEXT_PROFILE_SQL),
    (sj.last_review_format_profile, sp.LAST_REVIEW_FORMAT_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    data_dir = scale_dir(scale)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
