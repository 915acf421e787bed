"""Plan properties that matter at scale: no Python in the row path, filters reach the scan, no
single-partition window over buyers, bounded top-k before the shuffle."""

import pytest

from conftest import data_dir
from orderlens import jobs
from orderlens.operators.ranking import sort_results

PLAN_JOBS = [jobs.rfm_segmentation, jobs.clv_by_segment, jobs.product_affinity, jobs.geographic_patterns,
             jobs.cohort_retention, jobs.category_pair_counts, jobs.top_customers_per_state, jobs.monthly_revenue,
             jobs.validation_report, jobs.monthly_segment_snapshots]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_no_python_in_the_row_path(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_status_filter_reaches_the_order_scan(spark):
    plan = plan_of(jobs.rfm_metrics(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan


def test_buyer_scores_use_windows_over_range_sizes_only(spark):
    plan = plan_of(jobs.rfm_segmentation(spark, data_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("Window [sum(size" in line for line in windows)


def test_top_k_is_limited_per_partition_before_the_shuffle(spark):
    plan = plan_of(jobs.top_customers_per_state(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sort_results_uses_sql_null_order(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 7)], "id int, v int")
    assert [r.id for r in sort_results(df, [("v", True)]).collect()] == [2, 3, 1]
    assert [r.id for r in sort_results(df, [("v", False)]).collect()] == [1, 3, 2]
