"""Jobs compared with DuckDB statements of the same rules over the same tables."""

from __future__ import annotations

import pytest

from stockroom.plans import category_jobs, feed_jobs, refresh_jobs, report_jobs
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

PATHS = category_jobs.CATEGORY_PATHS_SQL

CASES = {
    "merge_key": (feed_jobs.merge_key_job, feed_jobs.MERGE_KEY_SQL),
    "malformed_sizes": (feed_jobs.malformed_sizes_job, feed_jobs.MALFORMED_SIZES_SQL),
    "category_paths": (category_jobs.category_paths_job, PATHS),
    "dedupe_categories": (category_jobs.dedupe_categories_job, category_jobs.DEDUPED_TREE_SQL),
    "rejected_products": (feed_jobs.rejected_products_job, feed_jobs.rejected_rows_sql(PATHS)),
    "dedupe_products": (refresh_jobs.dedupe_products_job, refresh_jobs.dedupe_products_sql(PATHS)),
    "dedupe_stored": (refresh_jobs.dedupe_stored_job, refresh_jobs.DEDUPE_STORED_SQL),
    "align_snapshots": (refresh_jobs.align_snapshots_job, refresh_jobs.align_snapshots_sql(PATHS)),
    "product_identity": (feed_jobs.product_identity_job, feed_jobs.PRODUCT_IDENTITY_SQL),
    "price_info": (feed_jobs.price_info_job, feed_jobs.PRICE_INFO_ROWS_SQL),
    "availability": (feed_jobs.availability_job, feed_jobs.AVAILABILITY_ROWS_SQL),
    "images": (feed_jobs.images_job, feed_jobs.IMAGES_ROWS_SQL),
    "attributes": (feed_jobs.attributes_job, feed_jobs.ATTRIBUTES_ROWS_SQL),
    "tags": (feed_jobs.tags_job, feed_jobs.TAGS_ROWS_SQL),
    "materials": (feed_jobs.materials_job, feed_jobs.MATERIALS_ROWS_SQL),
    "sizes": (feed_jobs.sizes_job, feed_jobs.SIZES_ROWS_SQL),
    "category_codes": (feed_jobs.category_codes_job, feed_jobs.CATEGORY_CODES_SQL),
    "product_categories": (feed_jobs.product_categories_job, feed_jobs.product_categories_sql(PATHS)),
    "tag_counts": (report_jobs.tag_counts_job, report_jobs.tag_counts_sql(PATHS)),
    "material_counts": (report_jobs.material_counts_job, report_jobs.material_counts_sql(PATHS)),
    "size_label_counts": (report_jobs.size_label_counts_job, report_jobs.size_label_counts_sql(PATHS)),
    "attribute_facets": (report_jobs.attribute_facets_job, report_jobs.attribute_facets_sql(PATHS)),
    "department_prices": (report_jobs.department_prices_job, report_jobs.department_prices_sql(PATHS)),
    "discount_report": (report_jobs.discount_report_job, report_jobs.discount_report_sql(PATHS)),
    "missing_images": (report_jobs.missing_images_job, report_jobs.missing_images_sql(PATHS)),
    "price_relation_issues": (report_jobs.price_relation_issues_job, report_jobs.price_relation_issues_sql(PATHS)),
    "attribute_coverage": (report_jobs.attribute_coverage_job, report_jobs.attribute_coverage_sql(PATHS)),
    "breadcrumb_counts": (category_jobs.breadcrumb_counts_job, report_jobs.breadcrumb_counts_sql(PATHS)),
    "top_codes": (report_jobs.top_codes_job, report_jobs.TOP_CODES_SQL),
    "product_lifecycle": (report_jobs.product_lifecycle_job, report_jobs.PRODUCT_LIFECYCLE_SQL),
    "flapping_products": (report_jobs.flapping_products_job, report_jobs.FLAPPING_PRODUCTS_SQL),
    "file_arrivals": (report_jobs.file_arrivals_job, report_jobs.FILE_ARRIVALS_SQL),
    "late_rows": (report_jobs.late_rows_job, report_jobs.LATE_ROWS_SQL),
    "repeated_rows": (report_jobs.repeated_rows_job, report_jobs.REPEATED_ROWS_SQL),
    "old_layout_files": (report_jobs.old_layout_files_job, report_jobs.OLD_LAYOUT_FILES_SQL),
    "key_collisions": (report_jobs.key_collisions_job, report_jobs.KEY_COLLISIONS_SQL),
    "catalog_duplicate_ids": (report_jobs.catalog_duplicate_ids_job, report_jobs.CATALOG_DUPLICATE_IDS_SQL),
    "orphan_catalog_products": (report_jobs.orphan_catalog_products_job, report_jobs.ORPHAN_CATALOG_PRODUCTS_SQL),
    "broken_categories_in_use": (
        category_jobs.broken_categories_in_use_job,
        category_jobs.BROKEN_CATEGORIES_IN_USE_SQL,
    ),
    "unknown_breadcrumbs": (category_jobs.unknown_breadcrumbs_job, category_jobs.UNKNOWN_BREADCRUMBS_SQL),
    "category_tree_issues": (category_jobs.category_tree_issues_job, category_jobs.CATEGORY_TREE_ISSUES_SQL),
    "category_product_counts": (
        category_jobs.category_product_counts_job,
        category_jobs.category_product_counts_sql(PATHS),
    ),
    "refresh_counts": (refresh_jobs.refresh_counts_job, refresh_jobs.refresh_counts_sql(PATHS)),
    "feed_day_profile": (report_jobs.feed_day_profile_job, report_jobs.feed_day_profile_sql(PATHS)),
    "snapshot_diff": (report_jobs.snapshot_diff_job, report_jobs.snapshot_diff_sql(PATHS)),
    "returning_products": (report_jobs.returning_products_job, report_jobs.returning_products_sql(PATHS)),
    "limit_audit": (report_jobs.limit_audit_job, report_jobs.limit_audit_sql(PATHS)),
    "refresh_catalog": (refresh_jobs.refresh_catalog_job, refresh_jobs.refresh_catalog_sql(PATHS)),
    "map_products": (feed_jobs.map_products_job, feed_jobs.map_products_sql(PATHS)),
    "conform_catalog": (feed_jobs.conform_catalog_job, feed_jobs.conform_catalog_sql(PATHS)),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(data_dir, sql))
