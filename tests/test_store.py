"""The versioned catalog store: publish after write, failed writes, first loads."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from stockroom.plans.feed_jobs import scan_categories_job
from stockroom.sources.feeds import MissingColumnsError, scan_catalog


def test_null_required_field_fails(spark):
    rows = spark.createDataFrame([(None, "t"), ("1", None)], "id string, title string")
    for i in range(2):
        with pytest.raises(Exception):
            scan_catalog(rows.limit(i + 1).orderBy(F.col("id").asc_nulls_first())).collect()


def test_ragged_csv_fails_unless_permissive(spark, scratch_dir):
    from stockroom.functions.schema import FEED_COLUMNS
    from stockroom.sources.feeds import read_product_csv

    with open(f"{scratch_dir}/feed.csv", "w") as fh:
        fh.write(",".join(FEED_COLUMNS) + "\n" + "7,short\n")
    with pytest.raises(Exception):
        read_product_csv(spark, f"{scratch_dir}/feed.csv").collect()
    row = read_product_csv(spark, f"{scratch_dir}/feed.csv", permissive=True).first()
    assert row.productCode == "7" and row.summary == "short" and row.sizes == ""


def test_category_scan_of_odd_rows_and_missing_columns(spark, odd, scratch_dir):
    found = scan_categories_job(spark, odd)
    raw = spark.read.parquet(f"{odd}/category_nodes.parquet").collect()
    assert found.columns == ["code", "name", "super_category"]
    assert Counter(map(tuple, found.collect())) == Counter(tuple(r[c] or "" for c in found.columns) for r in raw)
    rows = [(7, None, "x"), (7, None, "x")]
    spark.createDataFrame(rows, "code int, name string, super_category string").write.parquet(f"{scratch_dir}/category_nodes.parquet")
    assert [tuple(r) for r in scan_categories_job(spark, scratch_dir).collect()] == [("7", "", "x")] * 2
    spark.createDataFrame([("1", "a")], "code string, name string").write.parquet(f"{scratch_dir}/other/category_nodes.parquet")
    with pytest.raises(MissingColumnsError, match="super_category"):
        scan_categories_job(spark, f"{scratch_dir}/other")
