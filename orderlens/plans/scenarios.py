"""Campaign what-if models: win-back ROI and welcome-series value.

The model inputs are aggregated from the order tables in the same Spark plan
(segment value, cohort retention) and joined to a small scenario grid, so
nothing is collected to the driver. The grid is a parameter (a handful of
rates), broadcast by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import format_amount, format_percent, month_start
from orderlens.plans import sql_fragments as sq
from orderlens.plans.cohorts import COHORT_RETENTION_SQL
from orderlens.plans.segments import CLV_BY_SEGMENT_SQL
from orderlens.plans.shop import Shop

WIN_BACK_RATES = (0.01, 0.03, 0.05, 0.08, 0.10, 0.15, 0.20)
WELCOME_UPLIFTS = (0.05, 0.08, 0.10, 0.15, 0.20, 0.25, 0.30)


def _grid(spark: SparkSession, name: str, values: Sequence[float]) -> DataFrame:
    return F.broadcast(spark.createDataFrame([(float(v),) for v in values], f"{name} double"))


def retention_model_inputs(retention: DataFrame) -> DataFrame:
    """``avg_new_customers, base_retention_rate``: mean cohort size and plain mean month-1 rate.

    Each cohort weighs one; cohorts without a month-1 row are left out of the
    rate (their zero is never recorded in the long table).
    """
    idx = F.col("cohort_index")
    size0 = F.when(idx == 0, F.col("total_customers"))
    rate1 = F.when(idx == 1, F.col("retention_rate"))
    return retention.agg(
        (F.sum(size0).cast("double") / F.count(size0)).alias("avg_new_customers"),
        (F.sum(rate1).cast("double") / F.count(rate1)).alias("base_retention_rate"))


def retention_model_inputs_weighted(retention: DataFrame, shop: Shop) -> DataFrame:
    """Mean cohort size and month-1 retention pooled over cohorts whose month 1 is observable.

    A cohort's month 1 is observable when the cohort month is before the month
    of the latest valid purchase in the data.
    """
    horizon = shop.parsed_orders().agg(month_start(F.max("ts")).alias("_horizon"))
    per = retention.groupBy("cohort_month").agg(
        F.max(F.when(F.col("cohort_index") == 0, F.col("total_customers"))).alias("_size"),
        F.coalesce(F.max(F.when(F.col("cohort_index") == 1, F.col("active_customers"))), F.lit(0)).alias("_a1"))
    observable = F.col("cohort_month") < F.col("_horizon")
    agg = per.crossJoin(F.broadcast(horizon)).agg(
        (F.sum("_size").cast("double") / F.count("_size")).alias("avg_new_customers"),
        F.sum(F.when(observable, F.col("_a1"))).alias("_num"),
        F.sum(F.when(observable, F.col("_size"))).alias("_den"))
    return agg.select("avg_new_customers",
                      (F.lit(100.0) * F.col("_num").cast("double") / F.col("_den").cast("double"))
                      .alias("base_retention_rate"))


def win_back_roi(clv: DataFrame, segment: str = "At Risk", margin: float = 0.25, outreach_cost: float = 0.50,
                 rates: Sequence[float] = WIN_BACK_RATES) -> DataFrame:
    """Profit and ROI of a win-back campaign for each assumed success rate.

    ``N`` and the mean value come from the segment's row of the segment value
    report; no such row gives no rows.
    """
    src = clv.where(F.col("rfm_segment") == segment).select(
        F.col("total_customers").cast("double").alias("_n"),
        F.col("avg_clv_per_customer").cast("double").alias("_a"))
    g = src.crossJoin(_grid(clv.sparkSession, "success_rate", rates))
    cost = F.col("_n") * F.lit(float(outreach_cost))
    retained = F.col("_n") * F.col("success_rate")
    gross = retained * F.col("_a") * F.lit(float(margin))
    net = gross - cost
    return g.select(
        "success_rate",
        retained.cast("bigint").alias("retained_customers"),
        cost.alias("campaign_cost"),
        gross.alias("gross_profit"),
        net.alias("net_profit"),
        F.when(cost > 0, F.lit(100.0) * net / cost).otherwise(F.lit(0.0)).alias("roi_pct"))


def welcome_series_value(inputs: DataFrame, clv: DataFrame, base_as: str, segment: str = "Potential Loyalists",
                         incentive: float = 10.0, uplifts: Sequence[float] = WELCOME_UPLIFTS) -> DataFrame:
    """Annual value of raising month-1 retention by each relative uplift.

    ``base_as`` must be given: ``"fraction"`` uses the retention rate as a plain
    number, as the established report computes it (which makes head counts 100
    times too large); ``"percent"`` divides by 100, which is the correct reading.
    """
    if base_as not in ("fraction", "percent"):
        raise ValueError("base_as must be 'fraction' or 'percent'")
    ltv = clv.where(F.col("rfm_segment") == segment).select(F.col("avg_clv_per_customer").cast("double").alias("_ltv"))
    base = inputs.where(F.col("base_retention_rate").isNotNull()).select(
        F.col("avg_new_customers").alias("_new"), F.col("base_retention_rate").alias("_base"))
    g = base.crossJoin(F.broadcast(ltv)).crossJoin(_grid(clv.sparkSession, "uplift", uplifts))
    new_rate = F.col("_base") * (F.lit(1.0) + F.col("uplift"))
    extra = F.col("_new") * (new_rate - F.col("_base"))
    if base_as == "percent":
        extra = extra / F.lit(100.0)
    net = extra * (F.col("_ltv") - F.lit(float(incentive)))
    return g.select(
        "uplift",
        new_rate.alias("new_retention_rate"),
        extra.cast("bigint").alias("extra_customers_per_month"),
        net.alias("net_value_per_month"),
        (F.lit(12.0) * net).alias("annual_net_value"))


def welcome_series_display(values: DataFrame) -> DataFrame:
    """The projection as a display table: ``'5%'``, ``'5.74%'``, ``'1,234.50'`` labels."""
    rate = F.round(F.col("new_retention_rate").cast("string").cast("decimal(38,10)"), 2)
    return values.select(
        format_percent("uplift", 0).alias("uplift_label"),
        F.concat(rate.cast("string"), F.lit("%")).alias("new_retention_rate_label"),
        "extra_customers_per_month",
        format_amount("net_value_per_month", 2).alias("net_value_per_month_label"),
        "annual_net_value")


# --- reference SQL (DuckDB) for tests ---------------------------------------

RETENTION_MODEL_INPUTS_SQL = f"""WITH r AS ({COHORT_RETENTION_SQL})
SELECT CAST(sum(total_customers) FILTER (WHERE cohort_index = 0) AS DOUBLE) / count(total_customers) FILTER (WHERE cohort_index = 0) AS avg_new_customers,
       CAST(sum(retention_rate) FILTER (WHERE cohort_index = 1) AS DOUBLE) / count(retention_rate) FILTER (WHERE cohort_index = 1) AS base_retention_rate
FROM r"""

RETENTION_MODEL_INPUTS_WEIGHTED_SQL = f"""WITH r AS ({COHORT_RETENTION_SQL}),
h AS (SELECT {sq.month('max(' + sq.ts('order_purchase_timestamp') + ')')} AS horizon FROM shop_orders),
per AS (SELECT cohort_month, max(total_customers) FILTER (WHERE cohort_index = 0) AS size,
               coalesce(max(active_customers) FILTER (WHERE cohort_index = 1), 0) AS a1 FROM r GROUP BY 1)
SELECT CAST(sum(size) AS DOUBLE) / count(size) AS avg_new_customers,
       100.0 * CAST(sum(a1) FILTER (WHERE cohort_month < horizon) AS DOUBLE)
             / CAST(sum(size) FILTER (WHERE cohort_month < horizon) AS DOUBLE) AS base_retention_rate
FROM per, h"""

_RATES = ", ".join(f"(CAST({r} AS DOUBLE))" for r in WIN_BACK_RATES)
_UPLIFTS = ", ".join(f"(CAST({u} AS DOUBLE))" for u in WELCOME_UPLIFTS)

WIN_BACK_ROI_SQL = f"""WITH clv AS ({CLV_BY_SEGMENT_SQL}),
src AS (SELECT CAST(total_customers AS DOUBLE) AS n, CAST(avg_clv_per_customer AS DOUBLE) AS a FROM clv WHERE rfm_segment = 'At Risk'),
g AS (SELECT * FROM (VALUES {_RATES}) v(success_rate))
SELECT success_rate, CAST(trunc(n * success_rate) AS BIGINT) AS retained_customers,
       n * CAST(0.5 AS DOUBLE) AS campaign_cost,
       n * success_rate * a * CAST(0.25 AS DOUBLE) AS gross_profit,
       n * success_rate * a * CAST(0.25 AS DOUBLE) - n * CAST(0.5 AS DOUBLE) AS net_profit,
       CASE WHEN n * CAST(0.5 AS DOUBLE) > 0
            THEN CAST(100.0 AS DOUBLE) * (n * success_rate * a * CAST(0.25 AS DOUBLE) - n * CAST(0.5 AS DOUBLE)) / (n * CAST(0.5 AS DOUBLE))
            ELSE CAST(0 AS DOUBLE) END AS roi_pct
FROM src, g"""


def _welcome_sql(divisor: str) -> str:
    extra = f"(i.new * (i.base * (CAST(1.0 AS DOUBLE) + g.uplift) - i.base){divisor})"
    return f"""WITH clv AS ({CLV_BY_SEGMENT_SQL}),
i AS (SELECT avg_new_customers AS new, base_retention_rate AS base FROM ({RETENTION_MODEL_INPUTS_SQL}) WHERE base_retention_rate IS NOT NULL),
l AS (SELECT CAST(avg_clv_per_customer AS DOUBLE) AS ltv FROM clv WHERE rfm_segment = 'Potential Loyalists'),
g AS (SELECT * FROM (VALUES {_UPLIFTS}) v(uplift))
SELECT g.uplift, i.base * (CAST(1.0 AS DOUBLE) + g.uplift) AS new_retention_rate,
       CAST(trunc({extra}) AS BIGINT) AS extra_customers_per_month,
       {extra} * (l.ltv - CAST(10.0 AS DOUBLE)) AS net_value_per_month,
       CAST(12.0 AS DOUBLE) * ({extra} * (l.ltv - CAST(10.0 AS DOUBLE))) AS annual_net_value
FROM i, l, g"""


WELCOME_SERIES_VALUE_SQL = _welcome_sql("")
WELCOME_SERIES_VALUE_PERCENT_SQL = _welcome_sql(" / CAST(100.0 AS DOUBLE)")
