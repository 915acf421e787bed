"""The report is published whole or not at all."""

import pytest

from conftest import data_dir
from orderlens import jobs
from orderlens.plans import cohorts, segments
from orderlens.sources.publish import Version, read_published
from shop_fixture import write_shop
from util import rows_of

TABLES = {"customers", "orders", "order_items", "products", "validation_report", "rfm_segmentation", "clv_by_segment", "product_affinity",
          "geographic_patterns", "cohort_retention", "cohort_matrix", "win_back_roi", "welcome_series_value"}


def test_report_tables_equal_the_single_analyses(spark, scratch, tmp_path):
    shop = write_shop(spark, str(tmp_path))
    counts = dict(jobs.customer_report_refresh(spark, shop, scratch).collect())
    assert set(counts) == TABLES
    for name, count in counts.items():
        stored = read_published(spark, scratch, name)
        assert stored.count() == count
        job = getattr(jobs, "clean_" + name, None) or getattr(jobs, name)
        assert rows_of(stored) == rows_of(job(spark, shop))


def test_a_failing_table_leaves_the_run_before_readable(spark, scratch, tmp_path, monkeypatch):
    shop = write_shop(spark, str(tmp_path))
    jobs.customer_report_refresh(spark, shop, scratch)
    before = {name: rows_of(read_published(spark, scratch, name)) for name in ("orders", "clv_by_segment", "cohort_matrix")}

    def fail(*args, **kwargs):
        raise RuntimeError("made-up failure")
    for module, step in ((segments, "clv_by_segment"), (cohorts, "cohort_matrix")):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(module, step, fail)
            jobs.customer_report_refresh(spark, data_dir("sf0.001"), scratch)
    with pytest.raises(Exception):
        jobs.customer_report_refresh(spark, str(tmp_path / "missing"), scratch)
    assert {name: rows_of(read_published(spark, scratch, name)) for name in before} == before


def test_readers_follow_the_newest_version(spark, scratch):
    with pytest.raises(LookupError):
        read_published(spark, scratch, "numbers")
    for n in (3, 5):
        run = Version(spark, scratch)
        run.store("numbers", spark.range(n))
        run.publish()
    unfinished = Version(spark, scratch)
    unfinished.store("numbers", spark.range(9))
    assert read_published(spark, scratch, "numbers").count() == 5
