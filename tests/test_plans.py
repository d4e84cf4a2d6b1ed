"""Physical plans: no Cartesian products or nested-loop joins, and no Python on the hot path."""

from __future__ import annotations

import pytest

from stockroom.plans import category_jobs, feed_jobs, history_jobs, refresh_jobs, report_jobs

JOBS = {
    "map_products": feed_jobs.map_products_job,
    "conform_catalog": feed_jobs.conform_catalog_job,
    "rejected_products": feed_jobs.rejected_products_job,
    "dedupe_products": refresh_jobs.dedupe_products_job,
    "align_snapshots": refresh_jobs.align_snapshots_job,
    "refresh_counts": refresh_jobs.refresh_counts_job,
    "catalog_delta": refresh_jobs.catalog_delta_job,
    "category_product_counts": category_jobs.category_product_counts_job,
    "availability_history": history_jobs.availability_history_job,
    "catalog_versions": history_jobs.catalog_versions_job,
    "attribute_facets": report_jobs.attribute_facets_job,
    "feed_day_profile": report_jobs.feed_day_profile_job,
    "flapping_products": report_jobs.flapping_products_job,
    "snapshot_diff": report_jobs.snapshot_diff_job,
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_cross_products_or_python(spark, odd, name):
    plan = physical_plan(JOBS[name](spark, odd))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plan contains {node}"


def test_feed_scan_prunes_columns_and_pushes_the_day(spark, sf001):
    plan = physical_plan(refresh_jobs.retire_products_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(feed_day), EqualTo(feed_day," in plan
    late = physical_plan(report_jobs.late_rows_job(spark, sf001))
    scan = [line for line in late.splitlines() if "product_rows" in line and "ReadSchema" in line]
    assert scan and "description" not in scan[0]
