"""Ready-to-run analyses: each function takes a session and the folder holding the raw tables.

These are the entry points a scheduler or notebook calls. Each reads the
tables it needs from ``base_dir`` and returns a lazily planned DataFrame
(jobs that store tables write them under the session's shared checkpoint
folder, or under ``out_dir`` when given). Segment-based reports compute the
segment assignment once per call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning
from orderlens.plans import (cohorts, etl, feed, history, marketing, models, offers, reports, returning, revenue, rfm, scenarios,
                             segments)
from orderlens.plans.shop import Shop
from orderlens.plans.shop import order_lines as _order_lines
from orderlens.sources import schemas, tables
from orderlens.sources.store import merge_by_key, work_dir


def _shop(spark: SparkSession, base_dir: str, with_products: bool = False) -> Shop:
    return Shop.load(spark, base_dir, with_products=with_products)


def _segments(shop: Shop) -> DataFrame:
    return rfm.rfm_segmentation(shop)


# --- orders, buyers and segments ---------------------------------------------

def analysis_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day after the latest valid purchase over all orders."""
    return _shop(spark, base_dir).analysis_date()


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every matched (order, line, customer row) with person, status, purchase time and line value."""
    return _order_lines(_shop(spark, base_dir))


def rfm_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buyer's recency in days, distinct delivered orders and delivered spend."""
    return rfm.rfm_metrics(_shop(spark, base_dir))


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartile scores of recency, frequency and spend for every buyer."""
    return rfm.rfm_scores(_shop(spark, base_dir))


def rfm_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores and segment label of every buyer."""
    return rfm.rfm_segmentation(_shop(spark, base_dir))


def rfm_segmentation_recent_high(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments with recency scored so that the most recent buyers score 4."""
    return rfm.rfm_segmentation(_shop(spark, base_dir), recent_is_high=True)


def rfm_segmentation_as_of(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Segments as they stood on ``as_of``, from orders purchased before it."""
    return rfm.rfm_segmentation(_shop(spark, base_dir), as_of=as_of)


def rfm_cell_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers and spend in each (r, f, m) score cell."""
    return rfm.rfm_cell_counts(_segments(_shop(spark, base_dir)))


def campaign_audience(spark: SparkSession, base_dir: str, segment: str = "At Risk") -> DataFrame:
    """The buyers of one segment (At Risk by default), all segment columns."""
    return rfm.campaign_audience(_segments(_shop(spark, base_dir)), segment)


def campaign_holdout_split(spark: SparkSession, base_dir: str, segment: str = "At Risk") -> DataFrame:
    """A stable hash-based 10% control / 90% treatment split of a campaign audience."""
    return rfm.campaign_holdout_split(rfm.campaign_audience(_segments(_shop(spark, base_dir)), segment))


def approx_monetary_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate spend quartiles from a quantile sketch."""
    return rfm.approx_monetary_quartiles(rfm.rfm_metrics(_shop(spark, base_dir)))


def clv_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, share, mean historical spend, revenue and revenue share per segment."""
    return segments.clv_by_segment(_segments(_shop(spark, base_dir)))


def segment_category_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders and revenue per segment and product category."""
    shop = _shop(spark, base_dir, with_products=True)
    return segments.segment_category_kpis(shop, _segments(shop))


def product_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five categories per segment by delivered revenue, with shares."""
    shop = _shop(spark, base_dir, with_products=True)
    return segments.product_affinity(shop, _segments(shop))


def segment_state_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers per segment and state, lifetime spend added once per customer row."""
    shop = _shop(spark, base_dir)
    return segments.segment_state_kpis(shop, _segments(shop))


def geographic_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five states per segment by buyers, with buyer and revenue shares."""
    shop = _shop(spark, base_dir)
    return segments.geographic_patterns(shop, _segments(shop))


def geographic_patterns_by_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five states per segment, each order credited to its own state."""
    shop = _shop(spark, base_dir)
    return segments.geographic_patterns(shop, _segments(shop), revenue="by_order")


def segment_basket_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders, lines, mean order value and lines per order per segment."""
    shop = _shop(spark, base_dir)
    return segments.segment_basket_stats(shop, _segments(shop))


def segment_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers of each segment within each acquisition cohort."""
    shop = _shop(spark, base_dir)
    return segments.segment_by_cohort(_segments(shop), cohorts.customer_cohort(shop))


def top_sellers_per_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten sellers per segment by delivered revenue."""
    shop = _shop(spark, base_dir)
    return segments.top_sellers_per_segment(shop, _segments(shop))


def delivery_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase month, delivered orders arriving after the promised day and delays."""
    return revenue.delivery_performance(_shop(spark, base_dir))


def segment_report_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assign segments once, store the four segment reports, return the stored segment value rows."""
    return reports.segment_report_run(spark, _shop(spark, base_dir, with_products=True),
                                      out_dir or work_dir(spark, "segment_report"))


def customer_report_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole report from the raw tables and publish its 13 tables together; rows per table."""
    return reports.customer_report_refresh(spark, base_dir, out_dir or work_dir(spark, "customer_report"))


def cross_sell_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three products for each buyer that people with the same purchases bought most."""
    return offers.cross_sell_offers(_shop(spark, base_dir))


def win_back_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three products for each At Risk buyer, from the category they spent most on."""
    shop = _shop(spark, base_dir, with_products=True)
    return offers.win_back_offers(shop, _segments(shop))


def customer_profile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store and return one row of facts for each person: segment, spend, orders, home state and favourite category."""
    shop = _shop(spark, base_dir, with_products=True)
    return marketing.store_customer_profile(shop, _segments(shop), out_dir or work_dir(spark, "customer_profile"))


def win_back_campaign_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the mailing list of the At Risk campaign with its offers, and the list of people held back."""
    shop = _shop(spark, base_dir, with_products=True)
    return marketing.win_back_campaign_run(shop, _segments(shop), out_dir or work_dir(spark, "win_back_campaign"))


# --- categories, states and revenue -----------------------------------------

def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders, buyers and revenue per purchase month."""
    return revenue.monthly_revenue(_shop(spark, base_dir))


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders and revenue per purchase date."""
    return revenue.daily_revenue(_shop(spark, base_dir))


def revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cent between the raw order lines and the revenue in the report."""
    return revenue.revenue_reconciliation(_shop(spark, base_dir))


def category_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders and revenue per purchase month and category."""
    return revenue.category_monthly_revenue(_shop(spark, base_dir, with_products=True))


def category_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders holding two given categories, per category pair."""
    return revenue.category_pair_counts(_shop(spark, base_dir, with_products=True))


def category_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five categories per state by delivered revenue, with shares."""
    return revenue.category_share_by_state(_shop(spark, base_dir, with_products=True))


def top_customers_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten buyers with the highest delivered spend per state."""
    return revenue.top_customers_per_state(_shop(spark, base_dir))


def multi_state_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons whose customer rows name two or more states."""
    return revenue.multi_state_persons(_shop(spark, base_dir))


def approx_persons_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct persons per state (HyperLogLog++)."""
    return revenue.approx_persons_per_state(_shop(spark, base_dir))


# --- cohorts ----------------------------------------------------------------

def customer_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's acquisition cohort month."""
    return cohorts.customer_cohort(_shop(spark, base_dir))


def cohort_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons per acquisition cohort."""
    return cohorts.cohort_size(_shop(spark, base_dir))


def cohort_active_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active persons per cohort and month index."""
    return cohorts.cohort_active_counts(_shop(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly retention per cohort in long form."""
    return cohorts.cohort_retention(_shop(spark, base_dir))


def cohort_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention for months 1 to 12 per cohort in wide form."""
    return cohorts.cohort_matrix(cohorts.cohort_retention(_shop(spark, base_dir)))


def retention_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort-by-month retention table with gaps left empty."""
    return cohorts.retention_heatmap(cohorts.cohort_retention(_shop(spark, base_dir)))


def cohort_revenue_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered revenue per cohort and month index, cumulative per cohort member."""
    return cohorts.cohort_revenue_curve(_shop(spark, base_dir))


def category_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-1 retention of buyers by the categories of their first order."""
    return cohorts.category_cohort_retention(_shop(spark, base_dir, with_products=True))


def seller_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, the share of delivered revenue that the top 1% of sellers hold."""
    return revenue.seller_concentration(_shop(spark, base_dir))


def repeat_purchase_rate_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each cohort's persons with two or more orders."""
    return cohorts.repeat_purchase_rate_by_cohort(_shop(spark, base_dir))


def new_vs_returning_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-time and returning persons and orders per month."""
    return cohorts.new_vs_returning_monthly(_shop(spark, base_dir))


def approx_cohort_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated persons per cohort (HyperLogLog++)."""
    return cohorts.approx_cohort_sizes(_shop(spark, base_dir))


def second_order_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days after their first order people order again, allowing for recent buyers."""
    return returning.second_order_timing(_shop(spark, base_dir))


def repeat_rate_by_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of people who order again within 90 days of receipt, by how late their first order came."""
    return returning.repeat_rate_by_delay(_shop(spark, base_dir))


def second_order_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """What people buy in their second order, given the category of their first."""
    return returning.second_order_categories(_shop(spark, base_dir, with_products=True))


# --- campaign models --------------------------------------------------------

def retention_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cohort size and plain mean month-1 retention rate."""
    return scenarios.retention_model_inputs(cohorts.cohort_retention(_shop(spark, base_dir)))


def retention_model_inputs_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cohort size and pooled month-1 retention of observable cohorts."""
    shop = _shop(spark, base_dir)
    return scenarios.retention_model_inputs_weighted(cohorts.cohort_retention(shop), shop)


def win_back_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit and ROI of a win-back campaign for the At Risk segment per success rate."""
    return scenarios.win_back_roi(segments.clv_by_segment(_segments(_shop(spark, base_dir))))


def _welcome(spark: SparkSession, base_dir: str, base_as: str) -> DataFrame:
    shop = _shop(spark, base_dir)
    inputs = scenarios.retention_model_inputs(cohorts.cohort_retention(shop))
    return scenarios.welcome_series_value(inputs, segments.clv_by_segment(_segments(shop)), base_as=base_as)


def welcome_series_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual value of month-1 retention uplifts, rate used as a plain number."""
    return _welcome(spark, base_dir, "fraction")


def welcome_series_value_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual value of month-1 retention uplifts, rate read as a percent."""
    return _welcome(spark, base_dir, "percent")


def welcome_series_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """The welcome-series projection with display labels."""
    return scenarios.welcome_series_display(_welcome(spark, base_dir, "fraction"))


# --- feed and models -------------------------------------------------------

def late_order_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase date, orders arriving after later-purchased orders."""
    return feed.late_order_detection(_shop(spark, base_dir).orders)


def rfm_kmeans_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """K-means clusters of scaled recency, frequency and spend."""
    return models.rfm_kmeans_clusters(rfm.rfm_metrics(_shop(spark, base_dir)), k=k)


def repeat_purchase_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeat-purchase probability of every buyer, with the model's held-out AUC as a column."""
    scores, auc = models.repeat_purchase_model(_shop(spark, base_dir))
    return scores.withColumn("held_out_auc", F.lit(float(auc)))


def clv_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast 12-month spend of every buyer, with the model's held-out mean absolute error as a column."""
    scores, mae = models.clv_forecast(_shop(spark, base_dir))
    return scores.withColumn("held_out_mae", F.lit(float(mae)))


# --- history ----------------------------------------------------------------

def monthly_segment_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment sizes and spend at the start of every month."""
    return history.monthly_segment_snapshots(_shop(spark, base_dir))


def segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers moving between segments from 2023-01-01 to the end of the data."""
    return history.segment_migration(_shop(spark, base_dir))


def segment_return_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many people of each segment came back within 90 days by themselves, at every month start."""
    return history.segment_return_rates(_shop(spark, base_dir))


# --- loading, cleaning and checks -------------------------------------------

def _raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, base_dir, name)


def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned customer rows."""
    return cleaning.clean_customers(_raw(spark, base_dir, schemas.CUSTOMERS))


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned orders with strictly parsed times."""
    return cleaning.clean_orders(_raw(spark, base_dir, schemas.ORDERS))


def clean_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned order lines with parsed deadlines and exact cents."""
    return cleaning.clean_order_items(_raw(spark, base_dir, schemas.ORDER_ITEMS))


def clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned products with English categories and corrected column names."""
    return cleaning.clean_products(_raw(spark, base_dir, schemas.PRODUCTS), _raw(spark, base_dir, schemas.CATEGORY))


def translate_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw products with English category names (null when untranslated)."""
    return cleaning.translate_categories(_raw(spark, base_dir, schemas.PRODUCTS), _raw(spark, base_dir, schemas.CATEGORY))


def standardize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """``table_name, position, source_name, standard_name`` for every raw column (schema metadata only)."""
    rows = []
    for name in schemas.RAW_TABLES:
        for pos, col in enumerate(_raw(spark, base_dir, name).columns, start=1):
            rows.append((name, pos, col, cleaning.standard_name(col)))
    return spark.createDataFrame(rows, "table_name string, position int, source_name string, standard_name string")


def read_raw_with_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every raw table bound by name to its declared schema; report rows and columns loaded."""
    return tables.table_set_summary(spark, tables.read_raw_with_schema(spark, base_dir))


def load_table_set(spark: SparkSession, base_dir: str, on_missing: str = "skip") -> DataFrame:
    """Load the raw table files named by a table-to-path mapping and summarise what loaded."""
    mapping = {name: tables.table_path(base_dir, name) for name in schemas.RAW_TABLES}
    return tables.table_set_summary(spark, tables.load_table_set(spark, mapping, on_missing=on_missing))


def etl_clean_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw tables and replace the four stored tables; rows stored per table."""
    return etl.etl_clean_load(spark, base_dir, out_dir or work_dir(spark, "clean_tables"))


def drop_repeated_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each raw table without exact repeats; rows before and after."""
    return etl.drop_repeated_rows(spark, base_dir, out_dir or work_dir(spark, "distinct_tables"))


def quarantine_bad_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store usable and quarantined orders and lines; counts per table."""
    return etl.quarantine_bad_rows(spark, base_dir, out_dir or work_dir(spark, "quarantine"))


def orders_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge cleaned orders into a stored orders table keyed by order id."""
    return etl.orders_upsert(spark, base_dir, table_dir or work_dir(spark, "orders_table"))


def segments_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge current segments into a stored segments table keyed by person."""
    segs = _segments(_shop(spark, base_dir))
    return merge_by_key(spark, table_dir or work_dir(spark, "segments_table"), segs, rfm.PERSON, delete_missing=True)


def sql_over_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run analyst SQL over the cleaned tables registered as views."""
    return etl.sql_over_views(spark, base_dir)


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, duplicate, missing-value and sanity findings of the raw tables."""
    return etl.run_validation(spark, base_dir)


def check_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw columns whose type differs from the declared raw contract."""
    return etl.run_check_types(spark, base_dir)


def check_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fully repeated rows per raw table, every copy counted."""
    return etl.run_check_duplicates(spark, base_dir)


def check_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (null, NaN) per raw column."""
    return etl.run_check_missing(spark, base_dir)


def check_sanity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with negative price or freight."""
    return etl.run_check_sanity(spark, base_dir)


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose references find no partner, per relation."""
    return etl.referential_integrity_report(spark, base_dir)


def result_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export four report results as CSV and read them back; rows per result."""
    return reports.result_csv_export(spark, _shop(spark, base_dir, with_products=True),
                                     out_dir or work_dir(spark, "csv_results"))
