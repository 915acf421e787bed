"""Multi-output report runs: one segment assignment feeding every stored report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.quality import validation_report
from orderlens.plans import cohorts, etl, rfm, scenarios, segments
from orderlens.plans.shop import Shop
from orderlens.session import materialize
from orderlens.sources import schemas
from orderlens.sources.publish import Version
from orderlens.sources.store import overwrite_table, read_csv_result, row_counts, write_csv
from orderlens.sources.tables import bind_schema, read_shop_tables


def segment_report_run(spark: SparkSession, shop: Shop, out_dir: str) -> DataFrame:
    """Assign segments once and store the segment, value, category and state reports from it.

    The segment table is written first and read back, so all reports read the same
    assignment and it is computed once. Returns the stored segment value rows.
    """
    path = os.path.join(out_dir, "rfm_segmentation")
    overwrite_table(rfm.rfm_segmentation(shop), path)
    segs = spark.read.parquet(path)
    outputs = {
        "clv_by_segment": segments.clv_by_segment(segs),
        "product_affinity": segments.product_affinity(shop, segs),
        "geographic_patterns": segments.geographic_patterns(shop, segs),
    }
    for name, df in outputs.items():
        overwrite_table(df, os.path.join(out_dir, name))
    return spark.read.parquet(os.path.join(out_dir, "clv_by_segment"))


def customer_report_refresh(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Run the whole report on the raw tables and publish its 13 tables together.

    Stores the validation findings, the four cleaned tables, segments and segment reports, cohort retention (long
    and wide) and both campaign models. All of them come from one reading of the raw tables and one stored segment
    assignment. Findings do not stop the run. A missing or unreadable input or any failure raises, and readers
    (``sources.publish.read_published``) keep seeing the tables of the run before. Returns ``table_name,
    row_count``, read back after publishing.
    """
    raw = read_shop_tables(spark, raw_dir)
    bound = {name: bind_schema(df, schemas.RAW_STORED[name]) for name, df in raw.items()}
    shop = Shop(orders=bound[schemas.ORDERS], customers=bound[schemas.CUSTOMERS], items=bound[schemas.ORDER_ITEMS],
                products=bound[schemas.PRODUCTS], categories=bound[schemas.CATEGORY])
    run = Version(spark, out_dir)
    for name, df in etl.clean_tables(bound).items():
        run.store(name, df)
    run.store("validation_report", validation_report(spark, etl.with_english_categories(raw)))
    segs = run.store("rfm_segmentation", rfm.rfm_segmentation(shop))
    clv = run.store("clv_by_segment", segments.clv_by_segment(segs))
    run.store("product_affinity", segments.product_affinity(shop, segs))
    run.store("geographic_patterns", segments.geographic_patterns(shop, segs))
    retention = run.store("cohort_retention", cohorts.cohort_retention(shop))
    run.store("cohort_matrix", cohorts.cohort_matrix(retention))
    run.store("win_back_roi", scenarios.win_back_roi(clv))
    run.store("welcome_series_value", scenarios.welcome_series_value(scenarios.retention_model_inputs(retention), clv, base_as="fraction"))
    run.publish()
    return row_counts(run.tables)


def result_csv_export(spark: SparkSession, shop: Shop, out_dir: str) -> DataFrame:
    """Export segment value, top categories, top states and cohort retention as CSV and read them back.

    Returns ``result_name, row_count`` counted on the files read back.
    """
    segs = materialize(rfm.rfm_segmentation(shop))
    results = {
        "clv_by_segment": segments.clv_by_segment(segs),
        "product_affinity": segments.product_affinity(shop, segs),
        "geographic_patterns": segments.geographic_patterns(shop, segs),
        "cohort_retention": cohorts.cohort_retention(shop),
    }
    back = {}
    for name, df in results.items():
        path = os.path.join(out_dir, name)
        write_csv(df, path)
        back[name] = read_csv_result(spark, path, df.schema)
    return row_counts(back, "result_name")


RESULT_CSV_EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS result_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in [("clv_by_segment", segments.CLV_BY_SEGMENT_SQL),
                      ("product_affinity", segments.PRODUCT_AFFINITY_SQL),
                      ("geographic_patterns", segments.GEOGRAPHIC_PATTERNS_SQL),
                      ("cohort_retention", cohorts.COHORT_RETENTION_SQL)])
