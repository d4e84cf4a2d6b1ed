"""Reports without a SQL statement, checked by brute force, round trips or held-out accuracy."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stockroom.functions.schema import CATALOG_COLUMNS
from stockroom.plans import history_jobs, refresh_jobs, report_jobs
from stockroom.plans.context import CatalogData
from stockroom.plans.suggest_jobs import record_evidence, suggest
from tests.helpers import normalize, spark_rows

PROFILED = ["prod_categ", "sap_silhouette", "sap_upper", "sap_heelType", "sap_toeShape", "silhouette",
            "materialUpper", "materialMain"]


def test_value_variants(spark, odd):
    rows = CatalogData(spark, odd).rows.collect()
    groups = defaultdict(Counter)
    for r in rows:
        for c in PROFILED:
            v = r[c]
            if v:
                groups[(c, v.strip().casefold())][v] += 1
    expected = Counter(
        (c, n, tuple(sorted(vs)), sum(vs.values())) for (c, n), vs in groups.items() if len(vs) >= 2
    )
    assert spark_rows(report_jobs.value_variants_job(spark, odd)) == expected


def test_duplicate_titles(spark, odd):
    data = CatalogData(spark, odd)
    chosen = data.choices().where(F.col("chosen").isNotNull()).select("feed_day", "key", "chosen.summary").collect()
    groups = defaultdict(set)
    for r in chosen:
        n = " ".join(r.summary.split()).casefold()
        if n:
            groups[(r.feed_day.isoformat(), n)].add(r.key)
    expected = Counter((d, n, tuple(sorted(ks))) for (d, n), ks in groups.items() if len(ks) >= 2)
    assert spark_rows(report_jobs.duplicate_titles_job(spark, odd)) == expected


def refreshed(spark, data_dir):
    return {r.id: r for r in report_jobs.refreshed_catalog(spark, data_dir, "2026-03-01").collect()}


def test_export_json_round_trip(spark, odd):
    catalog = refreshed(spark, odd)
    out = history_jobs.export_catalog_json_job(spark, odd).collect()
    assert len(out) == len(catalog)
    for r in out:
        doc = json.loads(r.json)
        record = catalog[r.id].asDict(recursive=True)
        expected = {k: v for k, v in record.items() if v is not None}
        assert normalize(_drop_nulls(doc)) == normalize(_drop_nulls(expected))


def _drop_nulls(value):
    if isinstance(value, dict):
        return {k: _drop_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_drop_nulls(v) for v in value]
    return value


def test_flatten_and_departments(spark, odd):
    catalog = refreshed(spark, odd)
    flat = {r.id: r for r in report_jobs.flatten_catalog_job(spark, odd).collect()}
    assert set(flat) == set(catalog)
    for i, r in catalog.items():
        f = flat[i]
        assert f.price == (r.priceInfo.price if r.priceInfo else None)
        assert f.first_category == (r.categories[0] if r.categories else None)
        assert (f.categories, f.tags, f.attributes, f.sizes, f.materials) == (
            len(r.categories), len(r.tags), len(r.attributes), len(r.sizes), len(r.materials)
        )
        assert f.image_uri == (r.images[0].uri if r.images else None)
    per_dept = defaultdict(lambda: [0, 0, 0, 0])
    for r in catalog.values():
        d = r.categories[0].split(" > ")[0] if r.categories else None
        slot = 0 if r.availability == "IN_STOCK" else 1 if r.availability == "OUT_OF_STOCK" else 2
        per_dept[d][slot] += 1
        if slot == 0:
            per_dept[d][3] += r.availableQuantity
    expected = Counter((d, *v) for d, v in per_dept.items())
    assert spark_rows(report_jobs.availability_by_department_job(spark, odd)) == expected


def test_upsert_retire_delta_partition_the_refresh(spark, odd):
    catalog = refreshed(spark, odd)
    stored = {r.key: r.rec for r in CatalogData(spark, odd).stored_dedup.collect()}
    upserts = {r.id: r for r in refresh_jobs.upsert_products_job(spark, odd).collect()}
    retired = {r.id: r for r in refresh_jobs.retire_products_job(spark, odd).collect()}
    assert not set(upserts) & set(retired)
    for i, r in upserts.items():
        assert r.change == ("replace" if int(i) in stored else "insert")
        assert tuple(r)[: len(CATALOG_COLUMNS)] == tuple(catalog[i])
    for i, r in retired.items():
        assert r.availability == "OUT_OF_STOCK" and r.availableQuantity == 0
        assert tuple(r) == tuple(catalog[i])
    delta = {r.id: r.change for r in refresh_jobs.catalog_delta_job(spark, odd).collect()}
    for i, r in catalog.items():
        before = stored.get(int(i))
        change = "insert" if before is None else None if tuple(before) == tuple(r) else (
            "update" if i in upserts else "retire"
        )
        assert delta.get(i) == change, i


def test_first_load_holds_only_accepted_keys(spark, odd):
    first = {r.id: r for r in refresh_jobs.first_load_catalog_job(spark, odd).collect()}
    upserts = {r.id: r for r in refresh_jobs.upsert_products_job(spark, odd).collect()}
    assert set(first) == set(upserts)
    for i, r in first.items():
        assert tuple(r) == tuple(upserts[i])[: len(CATALOG_COLUMNS)]


def test_suggestions_beat_the_most_common_category_on_held_out_rows(spark, sf001):
    data = CatalogData(spark, sf001)
    chosen = data.choices().where(F.col("chosen").isNotNull()).select("feed_day", "key", "chosen.*")
    evidence = record_evidence(chosen)
    held_out = F.abs(F.hash("key", "feed_day")) % 5 == 0
    targets = evidence.where(held_out).withColumnRenamed("path", "truth")
    got = suggest(targets, evidence.where(~held_out)).collect()
    assert got
    hits = sum(r.truth == r.suggested_path for r in got)
    common = Counter(r.truth for r in got).most_common(1)[0][1]
    assert hits > 3 * common
    assert {r.basis for r in got} <= {"same_product", "silhouette+upper", "silhouette", "most_common"}


def test_small_groups_lean_on_broader_ones(spark):
    rows = [("a", "x", "A")] * 9 + [("a", "y", "B")] * 2 + [("b", "x", "C")] * 30
    evidence = spark.createDataFrame([("2026-03-01", i, *row) for i, row in enumerate(rows)], "feed_day string, key bigint, sil string, upper string, path string")
    evidence = evidence.withColumn("feed_day", F.to_date("feed_day"))
    asked = [("a", "x"), ("a", "y"), ("a", "z"), ("c", "x")]
    targets = spark.createDataFrame([(None, None, *row) for row in asked], "feed_day date, key bigint, sil string, upper string")
    got = {(r.sil, r.upper): (r.suggested_path, r.basis) for r in suggest(targets, evidence).collect()}
    # two records of (a, y) do not outweigh what silhouette a has otherwise
    assert got == {
        ("a", "x"): ("A", "silhouette+upper"),
        ("a", "y"): ("A", "silhouette+upper"),
        ("a", "z"): ("A", "silhouette"),
        ("c", "x"): ("C", "most_common"),
    }
    nothing = suggest(targets, evidence.where("false")).collect()
    assert [r.suggested_path for r in nothing] == [None] * 4
