"""Every query with reference SQL returns exactly the rows of that SQL, on clean and on odd tables."""

import pytest

from conftest import data_dir, duck_over
from orderlens import jobs
from orderlens.plans import cohorts, etl, history, marketing, offers, reports, returning, revenue, rfm, scenarios, segments
from orderlens.plans import shop as shop_plans
from util import rows_of, rows_of_sql

CASES = [
    (jobs.analysis_date, shop_plans.ANALYSIS_DATE_SQL),
    (jobs.order_lines, shop_plans.ORDER_LINES_SQL),
    (jobs.rfm_metrics, rfm.RFM_METRICS_SQL),
    (jobs.rfm_scores, rfm.RFM_SCORES_SQL),
    (jobs.rfm_segmentation, rfm.RFM_SEGMENTATION_SQL),
    (jobs.rfm_segmentation_recent_high, rfm.RFM_SEGMENTATION_RECENT_HIGH_SQL),
    (jobs.rfm_segmentation_as_of, rfm.RFM_SEGMENTATION_AS_OF_2023_SQL),
    (jobs.rfm_cell_counts, rfm.RFM_CELL_COUNTS_SQL),
    (jobs.campaign_audience, rfm.CAMPAIGN_AUDIENCE_SQL),
    (jobs.clv_by_segment, segments.CLV_BY_SEGMENT_SQL),
    (jobs.segment_category_kpis, segments.SEGMENT_CATEGORY_KPIS_SQL),
    (jobs.product_affinity, segments.PRODUCT_AFFINITY_SQL),
    (jobs.segment_state_kpis, segments.SEGMENT_STATE_KPIS_SQL),
    (jobs.geographic_patterns, segments.GEOGRAPHIC_PATTERNS_SQL),
    (jobs.geographic_patterns_by_order, segments.GEOGRAPHIC_PATTERNS_BY_ORDER_SQL),
    (jobs.segment_basket_stats, segments.SEGMENT_BASKET_STATS_SQL),
    (jobs.monthly_revenue, revenue.MONTHLY_REVENUE_SQL),
    (jobs.category_monthly_revenue, revenue.CATEGORY_MONTHLY_REVENUE_SQL),
    (jobs.category_pair_counts, revenue.CATEGORY_PAIR_COUNTS_SQL),
    (jobs.category_share_by_state, revenue.CATEGORY_SHARE_BY_STATE_SQL),
    (jobs.top_customers_per_state, revenue.TOP_CUSTOMERS_PER_STATE_SQL),
    (jobs.multi_state_persons, revenue.MULTI_STATE_PERSONS_SQL),
    (jobs.customer_cohort, cohorts.CUSTOMER_COHORT_SQL),
    (jobs.cohort_size, cohorts.COHORT_SIZE_SQL),
    (jobs.cohort_active_counts, cohorts.COHORT_ACTIVE_COUNTS_SQL),
    (jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    (jobs.cohort_revenue_curve, cohorts.COHORT_REVENUE_CURVE_SQL),
    (jobs.repeat_purchase_rate_by_cohort, cohorts.REPEAT_PURCHASE_RATE_BY_COHORT_SQL),
    (jobs.new_vs_returning_monthly, cohorts.NEW_VS_RETURNING_MONTHLY_SQL),
    (jobs.retention_model_inputs, scenarios.RETENTION_MODEL_INPUTS_SQL),
    (jobs.retention_model_inputs_weighted, scenarios.RETENTION_MODEL_INPUTS_WEIGHTED_SQL),
    (jobs.win_back_roi, scenarios.WIN_BACK_ROI_SQL),
    (jobs.welcome_series_value, scenarios.WELCOME_SERIES_VALUE_SQL),
    (jobs.welcome_series_value_percent, scenarios.WELCOME_SERIES_VALUE_PERCENT_SQL),
    (jobs.check_sanity, etl.CHECK_SANITY_SQL),
    (jobs.referential_integrity_report, etl.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (jobs.daily_revenue, revenue.DAILY_REVENUE_SQL),
    (jobs.seller_concentration, revenue.SELLER_CONCENTRATION_SQL),
    (jobs.category_cohort_retention, cohorts.CATEGORY_COHORT_RETENTION_SQL),
    (jobs.clean_customers, etl.CLEAN_CUSTOMERS_SQL),
    (jobs.clean_orders, etl.CLEAN_ORDERS_SQL),
    (jobs.clean_order_items, etl.CLEAN_ORDER_ITEMS_SQL),
    (jobs.clean_products, etl.CLEAN_PRODUCTS_SQL),
    (jobs.translate_categories, etl.TRANSLATE_CATEGORIES_SQL),
    (jobs.check_duplicates, etl.CHECK_DUPLICATES_SQL),
    (jobs.check_missing, etl.CHECK_MISSING_SQL),
    (jobs.check_types, etl.CHECK_TYPES_SQL),
    (jobs.validation_report, etl.VALIDATION_REPORT_SQL),
    (jobs.read_raw_with_schema, etl.READ_RAW_WITH_SCHEMA_SQL),
    (jobs.load_table_set, etl.READ_RAW_WITH_SCHEMA_SQL),
    (jobs.standardize_columns, etl.STANDARDIZE_COLUMNS_SQL),
    (jobs.sql_over_views, etl.STATE_MONTH_REVENUE_REFERENCE_SQL),
    (jobs.quarantine_bad_rows, etl.QUARANTINE_BAD_ROWS_SQL),
    (jobs.segment_by_cohort, segments.SEGMENT_BY_COHORT_SQL),
    (jobs.segment_migration, segments.SEGMENT_MIGRATION_SQL),
    (jobs.monthly_segment_snapshots, history.MONTHLY_SEGMENT_SNAPSHOTS_SQL),
    (jobs.cohort_matrix, cohorts.COHORT_MATRIX_SQL),
    (jobs.top_sellers_per_segment, segments.TOP_SELLERS_PER_SEGMENT_SQL),
    (jobs.delivery_performance, revenue.DELIVERY_PERFORMANCE_SQL),
    (jobs.cross_sell_offers, offers.CROSS_SELL_OFFERS_SQL),
    (jobs.win_back_offers, offers.WIN_BACK_OFFERS_SQL),
    (jobs.second_order_timing, returning.SECOND_ORDER_TIMING_SQL),
    (jobs.repeat_rate_by_delay, returning.REPEAT_RATE_BY_DELAY_SQL),
    (jobs.second_order_categories, returning.SECOND_ORDER_CATEGORIES_SQL),
    (jobs.segment_return_rates, history.SEGMENT_RETURN_RATES_SQL),
    (jobs.revenue_reconciliation, revenue.REVENUE_RECONCILIATION_SQL),
    (jobs.customer_profile, marketing.CUSTOMER_PROFILE_SQL),
]


STORING = [
    (jobs.etl_clean_load, etl.ETL_CLEAN_LOAD_SQL),
    (jobs.drop_repeated_rows, etl.DROP_REPEATED_ROWS_SQL),
    (jobs.orders_upsert, etl.ORDERS_UPSERT_SQL),
    (jobs.segments_upsert, rfm.RFM_SEGMENTATION_SQL),
    (jobs.result_csv_export, reports.RESULT_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", STORING, ids=[c[0].__name__ for c in STORING])
def test_storing_jobs_equal_reference_sql(spark, scratch, job, sql):
    import os
    path = data_dir("odd")
    got = rows_of(job(spark, path, os.path.join(scratch, "out")))
    assert got == rows_of_sql(duck_over(path), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    con = duck_over(path)
    got = rows_of(job(spark, path))
    want = rows_of_sql(con, sql)
    assert len(got) == len(want)
    assert got == want
