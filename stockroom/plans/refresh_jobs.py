"""The catalog refresh and the questions around one refresh.

``refresh_catalog`` is the loader's job: map one daily snapshot, set rejected
rows aside, merge the records into the stored catalog and publish the result
as a new catalog version. The other jobs here expose its intermediate sides
(align, upsert, retire) and summarise what it did (counts, delta).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.rules import DEFAULT_CONFIG, MappingConfig
from stockroom.operators.mapping import accepted, reasons
from stockroom.operators.merge import (
    dedupe_stored,
    keyed_choices,
    merge_day,
    merged_catalog,
    new_records,
    selection_struct,
    stored_keyed,
    stored_passthrough,
)
from stockroom.plans.context import DEFAULT_DAY, CatalogData, as_date
from stockroom.plans.feed_jobs import BAD_DECIMAL_SQL, KEY_SQL, SIZE_MALFORMED_SQL, categorized_rows_sql
from stockroom.sources.catalog_store import CatalogStore, Version
from stockroom.sources.feeds import empty_catalog
from stockroom.sources.workspace import run_folder


class RejectedRowsError(RuntimeError):
    """A strict refresh found rows it would have to set aside."""

    def __init__(self, count: int):
        super().__init__(f"refusing to refresh: {count} feed rows would be rejected")
        self.count = count


@dataclass
class RefreshResult:
    catalog: DataFrame
    version: Version
    rejected: DataFrame
    malformed_sizes: DataFrame


def rejected_report(annotated: DataFrame) -> DataFrame:
    return annotated.select("feed_day", "productCode", "source_file", F.explode(reasons()).alias("reason"))


def malformed_report(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col("malformed")).select("feed_day", "productCode", "sizes")


def merge_snapshot(annotated: DataFrame, stored: DataFrame, config: MappingConfig = DEFAULT_CONFIG) -> DataFrame:
    """(key, rec, change, stored) of merging one snapshot's annotated rows into ``stored``."""
    day_new = new_records(keyed_choices(annotated, [], config), [], config)
    return merge_day(dedupe_stored(stored), day_new)


def apply_snapshot(
    annotated: DataFrame,
    stored: DataFrame | None,
    store: CatalogStore,
    meta: dict,
    config: MappingConfig = DEFAULT_CONFIG,
    strict: bool = False,
    extra_reports: dict[str, DataFrame] | None = None,
) -> RefreshResult:
    """Merge annotated feed rows into ``stored`` and publish the result in ``store``.

    Rejected rows are quarantined in a report next to the version (or, when
    ``strict``, make the job fail before anything is written). The version is
    published only after the catalog and all reports were written.
    """
    spark = annotated.sparkSession
    annotated = annotated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = rejected_report(annotated)
        if strict:
            bad = annotated.where(~accepted()).count()
            if bad:
                raise RejectedRowsError(bad)
        previous = stored if stored is not None else empty_catalog(spark)
        merged = merge_snapshot(annotated, previous, config)
        catalog = merged_catalog(merged, stored_passthrough(previous))
        reports = {"rejected": rejected, "malformed_sizes": malformed_report(annotated), **(extra_reports or {})}
        version = store.write(catalog, meta, reports=reports)
    finally:
        annotated.unpersist()
    return RefreshResult(
        catalog=store.read(version),
        version=version,
        rejected=store.read_report(version, "rejected"),
        malformed_sizes=store.read_report(version, "malformed_sizes"),
    )


def refresh_store(
    spark: SparkSession,
    data: CatalogData,
    store: CatalogStore,
    day: str | dt.date,
    strict: bool = False,
) -> RefreshResult:
    """Refresh the newest catalog of ``store`` with one feed day.

    A missing catalog is a first load; a catalog that exists but cannot be
    read raises.
    """
    stored = store.read()
    day = as_date(day)
    return apply_snapshot(data.annotated(day), stored, store, {"feed_day": day.isoformat()}, data.config, strict)


def refresh_catalog_job(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Merge one daily snapshot into the stored catalog and publish a new version."""
    data = CatalogData(spark, data_dir)
    store = CatalogStore(spark, run_folder(spark, "catalog"))
    day = as_date(day)
    result = apply_snapshot(data.annotated(day), data.stored, store, {"feed_day": day.isoformat()}, data.config)
    return result.catalog


def first_load_catalog_job(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Build the first catalog version from one snapshot in a new location."""
    data = CatalogData(spark, data_dir)
    store = CatalogStore(spark, run_folder(spark, "catalog"))
    return refresh_store(spark, data, store, day).catalog


def refresh_catalog_strict_job(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Validate one snapshot: the rows that would be rejected, with their reasons.

    When there are none, the refresh goes on and publishes a version; when
    there are some, nothing is written (``refresh_store(strict=True)`` raises
    ``RejectedRowsError`` naming the count for callers that want the failure).
    """
    data = CatalogData(spark, data_dir)
    annotated = data.annotated(as_date(day))
    found = annotated.select("feed_day", "productCode", F.explode(reasons()).alias("reason"))
    if found.isEmpty():
        store = CatalogStore(spark, run_folder(spark, "catalog"))
        apply_snapshot(annotated, data.stored, store, {"feed_day": as_date(day).isoformat()}, data.config)
    return found


def _merge(spark: SparkSession, data_dir: str, day: str | dt.date) -> tuple[CatalogData, DataFrame]:
    data = CatalogData(spark, data_dir)
    return data, merge_snapshot(data.annotated(as_date(day)), data.stored, data.config)


def align_snapshots_job(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Which side of the merge each stored or new key is on; only keys are moved, no records."""
    data = CatalogData(spark, data_dir)
    fed = data.annotated(as_date(day)).groupBy("key").agg(F.max(accepted()).alias("in_new"))
    stored = stored_keyed(data.stored).select("key", F.lit(True).alias("in_stored")).distinct()
    both = stored.where("key is not null").join(fed.where("key is not null"), "key", "full")
    in_stored, in_new = (F.coalesce(c, F.lit(False)) for c in ("in_stored", "in_new"))
    return both.where(in_stored | in_new).select(
        "key",
        in_stored.alias("in_stored"),
        in_new.alias("in_new"),
        (F.col("in_new").isNotNull() & ~in_new).alias("seen_only"),
    )


def upsert_products_job(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Records a snapshot inserts or replaces, whole."""
    _, merged = _merge(spark, data_dir, day)
    return merged.where(F.col("change").isin("insert", "replace")).select("rec.*", "change")


def retire_products_job(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Stored records a snapshot no longer lists, marked out of stock."""
    _, merged = _merge(spark, data_dir, day)
    return merged.where(F.col("change") == "retire").select("rec.*")


def refresh_counts_job(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """What one refresh did, in one row."""
    data = CatalogData(spark, data_dir)
    annotated = data.annotated(as_date(day))
    merged = merge_snapshot(annotated, data.stored, data.config)

    def n(cond):
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    zero = F.lit(0)
    change = F.col("change")
    parts = [
        merged.select(
            n(change == "insert").alias("inserted"),
            n(change == "replace").alias("replaced"),
            n(change == "retire").alias("retired"),
            n(change == "keep").alias("kept"),
            zero.alias("rejected_rows"),
            zero.alias("malformed_size_rows"),
            n(F.col("rec").isNotNull()).alias("catalog_rows"),
        ),
        annotated.select(
            zero.alias("inserted"),
            zero.alias("replaced"),
            zero.alias("retired"),
            zero.alias("kept"),
            n(~accepted()).alias("rejected_rows"),
            n(F.col("malformed")).alias("malformed_size_rows"),
            zero.alias("catalog_rows"),
        ),
        stored_passthrough(data.stored).select(
            *[zero.alias(c) for c in ["inserted", "replaced", "retired", "kept", "rejected_rows", "malformed_size_rows"]],
            F.lit(1).alias("catalog_rows"),
        ),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    cols = ["inserted", "replaced", "retired", "kept", "rejected_rows", "malformed_size_rows", "catalog_rows"]
    return union.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def catalog_delta_job(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Only the records one refresh changes: inserted, updated or retired."""
    _, merged = _merge(spark, data_dir, day)
    change = F.col("change")
    delta = (
        F.when(change == "insert", F.lit("insert"))
        .when(~F.col("rec").eqNullSafe(F.col("stored")) & (change == "replace"), F.lit("update"))
        .when(~F.col("rec").eqNullSafe(F.col("stored")) & (change == "retire"), F.lit("retire"))
    )
    return merged.select("rec", delta.alias("delta")).where(F.col("delta").isNotNull()).select(
        "rec.*", F.col("delta").alias("change")
    )


def dedupe_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chosen feed row per (feed_day, key) among accepted rows."""
    data = CatalogData(spark, data_dir)
    candidates = data.annotated().where(accepted())
    grouped = candidates.groupBy("feed_day", "key").agg(
        F.min(selection_struct(data.config)).alias("chosen"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("productCode").alias("spellings"),
    )
    return grouped.select(
        "feed_day",
        "key",
        F.col("chosen.productCode").alias("productCode"),
        F.col("chosen.summary").alias("summary"),
        F.col("chosen.salePrice").alias("salePrice"),
        F.col("chosen.inventory").alias("inventory"),
        "rows",
        "spellings",
    )


def dedupe_stored_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored record per integer id, with the number of stored copies."""
    kept = dedupe_stored(CatalogData(spark, data_dir).stored)
    return kept.select(
        "key",
        F.col("rec.id").alias("id"),
        F.col("rec.title").alias("title"),
        F.col("rec.priceInfo.price").alias("price"),
        F.col("rec.availableQuantity").alias("availableQuantity"),
        "copies",
    )


def write_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a catalog as a new complete version, then read the newest version back."""
    data = CatalogData(spark, data_dir)
    store = CatalogStore(spark, run_folder(spark, "catalog"))
    store.create()
    version = store.write(data.stored, {"source": "catalog_snapshot"})
    return store.read(version)


# DuckDB statements stating the same results over the raw tables, used to
# check the jobs above.
def accepted_rows_sql(paths_sql: str) -> str:
    """Feed rows with their key, the ones rejected_products does not list."""
    key = KEY_SQL.format(c="productCode")
    qty = KEY_SQL.format(c="inventory")
    bad_price = BAD_DECIMAL_SQL.format(c="salePrice") + " OR " + BAD_DECIMAL_SQL.format(c="listPrice")
    return f"""
WITH paths AS (SELECT * FROM ({paths_sql})),
r AS (
  SELECT *, row_number() OVER () AS rid, {key} AS key,
         CASE WHEN coalesce(category, '') = '' THEN coalesce(categoryGallery, '') ELSE category END AS cell
  FROM product_rows),
codes AS (SELECT rid, unnest(string_split(cell, ',')) AS code FROM r),
bad_cat AS (
  SELECT DISTINCT rid FROM codes c LEFT JOIN paths p ON p.code = c.code
  WHERE p.path IS NULL OR c.code = '' OR contains(c.code, ' '))
SELECT r.* FROM r LEFT JOIN bad_cat b ON b.rid = r.rid
WHERE r.key IS NOT NULL AND b.rid IS NULL AND ({qty}) IS NOT NULL AND NOT ({bad_price})
"""


DEDUPE_ORDER_SQL = ", ".join(
    f"coalesce({c}, '')"
    for c in [
        "summary", "description", "category", "categoryGallery", "salePrice", "listPrice", "inventory",
        "product_global_url", "main_sq_gy_800X800", "sizes", "prod_categ", "sap_silhouette", "sap_upper",
        "sap_heelType", "sap_toeShape", "silhouette", "materialUpper", "materialMain", "productCode",
    ]
) + ", " + ", ".join(
    f"{c} IS NULL"
    for c in [
        "prod_categ", "sap_silhouette", "sap_upper", "sap_heelType", "sap_toeShape", "silhouette",
        "materialUpper", "materialMain",
    ]
)


def dedupe_products_sql(paths_sql: str) -> str:
    return f"""
WITH a AS ({accepted_rows_sql(paths_sql)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed_day, key ORDER BY {DEDUPE_ORDER_SQL}) AS rn,
         count(*) OVER (PARTITION BY feed_day, key) AS n
  FROM a),
spell AS (SELECT feed_day, key, count(DISTINCT productCode) AS spellings FROM a GROUP BY 1, 2)
SELECT r.feed_day, r.key, coalesce(r.productCode, '') AS productCode, coalesce(r.summary, '') AS summary,
       coalesce(r.salePrice, '') AS salePrice, coalesce(r.inventory, '') AS inventory,
       r.n AS rows, s.spellings
FROM ranked r JOIN spell s USING (feed_day, key) WHERE r.rn = 1
"""


STORED_KEY_SQL = (
    "CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN try_cast(trim(id, ' ') AS BIGINT) END"
)

DEDUPE_STORED_SQL = f"""
WITH s AS (SELECT *, {STORED_KEY_SQL} AS key FROM catalog_snapshot),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY key
      ORDER BY title NULLS FIRST, description NULLS FIRST, priceInfo.price NULLS FIRST,
               priceInfo.originalPrice NULLS FIRST, availableQuantity NULLS FIRST,
               availability NULLS FIRST, categories NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY key) AS copies
  FROM s WHERE key IS NOT NULL)
SELECT key, id, title, priceInfo.price AS price, availableQuantity, copies FROM ranked WHERE rn = 1
"""


def align_snapshots_sql(paths_sql: str, day: str = "2026-03-01") -> str:
    return f"""
WITH a AS ({accepted_rows_sql(paths_sql)}),
stored AS (SELECT DISTINCT {STORED_KEY_SQL} AS key FROM catalog_snapshot),
stored_keys AS (SELECT key FROM stored WHERE key IS NOT NULL),
new_keys AS (SELECT DISTINCT key FROM a WHERE feed_day = DATE '{day}'),
seen AS (SELECT DISTINCT {KEY_SQL.format(c="productCode")} AS key FROM product_rows WHERE feed_day = DATE '{day}'),
u AS (SELECT key FROM stored_keys UNION SELECT key FROM new_keys)
SELECT u.key,
       u.key IN (SELECT key FROM stored_keys) AS in_stored,
       u.key IN (SELECT key FROM new_keys) AS in_new,
       u.key IN (SELECT key FROM stored_keys) AND u.key NOT IN (SELECT key FROM new_keys)
         AND u.key IN (SELECT key FROM seen WHERE key IS NOT NULL) AS seen_only
FROM u
"""


def refresh_counts_sql(paths_sql: str, day: str = "2026-03-01") -> str:
    key = KEY_SQL.format(c="productCode")
    return f"""
WITH a AS ({accepted_rows_sql(paths_sql)}),
stored_keys AS (SELECT DISTINCT {STORED_KEY_SQL} AS key FROM catalog_snapshot WHERE {STORED_KEY_SQL} IS NOT NULL),
passthrough AS (SELECT count(*) AS n FROM catalog_snapshot WHERE {STORED_KEY_SQL} IS NULL),
new_keys AS (SELECT DISTINCT key FROM a WHERE feed_day = DATE '{day}'),
seen AS (SELECT DISTINCT {key} AS key FROM product_rows WHERE feed_day = DATE '{day}' AND {key} IS NOT NULL),
rej AS (SELECT count(*) AS n FROM ({rejected_day_rows_sql(paths_sql, day)})),
mal AS (SELECT count(*) AS n FROM product_rows WHERE feed_day = DATE '{day}' AND {SIZE_MALFORMED_SQL})
SELECT
  (SELECT count(*) FROM new_keys WHERE key NOT IN (SELECT key FROM stored_keys)) AS inserted,
  (SELECT count(*) FROM new_keys WHERE key IN (SELECT key FROM stored_keys)) AS replaced,
  (SELECT count(*) FROM stored_keys WHERE key NOT IN (SELECT key FROM seen)) AS retired,
  (SELECT count(*) FROM stored_keys WHERE key IN (SELECT key FROM seen) AND key NOT IN (SELECT key FROM new_keys)) AS kept,
  (SELECT n FROM rej) AS rejected_rows,
  (SELECT n FROM mal) AS malformed_size_rows,
  (SELECT count(*) FROM (SELECT key FROM stored_keys UNION SELECT key FROM new_keys)) + (SELECT n FROM passthrough)
    AS catalog_rows
"""


def rejected_day_rows_sql(paths_sql: str, day: str) -> str:
    """Rows of one feed day with at least one loading problem."""
    qty = KEY_SQL.format(c="inventory")
    key = KEY_SQL.format(c="productCode")
    bad_price = BAD_DECIMAL_SQL.format(c="salePrice") + " OR " + BAD_DECIMAL_SQL.format(c="listPrice")
    return f"""
SELECT * FROM ({categorized_rows_sql(paths_sql)})
WHERE feed_day = DATE '{day}'
  AND (categories IS NULL OR ({key}) IS NULL OR ({qty}) IS NULL OR ({bad_price}))
"""


def refresh_catalog_sql(paths_sql: str, day: str = "2026-03-01") -> str:
    """DuckDB statement of one refresh: the 32 stored fields of every output record."""
    from stockroom.plans.feed_jobs import records_sql

    key = KEY_SQL.format(c="productCode")
    new_cols = (
        "NULL::VARCHAR AS name, id, 'PRIMARY' AS type, id AS primaryProductId, []::VARCHAR[] AS collectionMemberIds, "
        "NULL::VARCHAR AS gtin, categories, title, []::VARCHAR[] AS brands, description, NULL::VARCHAR AS languageCode, "
        "attributes, tags, priceInfo, NULL AS rating, NULL::VARCHAR AS expireTime, NULL AS ttl, "
        "NULL::VARCHAR AS availableTime, availability, availableQuantity, [] AS fulfillmentInfo, uri, images, "
        "NULL AS audience, NULL AS colorInfo, sizes, materials, []::VARCHAR[] AS patterns, []::VARCHAR[] AS conditions, "
        "NULL::VARCHAR AS retrievableFields, NULL::VARCHAR AS publishTime, [] AS promotions"
    )
    stored_cols = (
        "name, id, type, primaryProductId, collectionMemberIds, gtin, categories, title, brands, description, "
        "languageCode, attributes, tags, priceInfo, rating, expireTime, ttl, availableTime, {avail}, {qty}, "
        "fulfillmentInfo, uri, images, audience, colorInfo, sizes, materials, patterns, conditions, "
        "retrievableFields, publishTime, promotions"
    )
    return f"""
WITH records AS (SELECT * FROM ({records_sql(paths_sql)}) WHERE feed_day = DATE '{day}'),
s AS (SELECT *, {STORED_KEY_SQL} AS key FROM catalog_snapshot),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY key ORDER BY title NULLS FIRST, description NULLS FIRST, priceInfo.price NULLS FIRST,
               priceInfo.originalPrice NULLS FIRST, availableQuantity NULLS FIRST, availability NULLS FIRST,
               categories NULLS FIRST) AS rn FROM s WHERE key IS NOT NULL) WHERE rn = 1),
seen AS (SELECT DISTINCT {key} AS key FROM product_rows WHERE feed_day = DATE '{day}' AND {key} IS NOT NULL)
SELECT {new_cols} FROM records
UNION ALL
SELECT {stored_cols.format(avail="availability", qty="availableQuantity")} FROM kept
WHERE key NOT IN (SELECT key FROM records) AND key IN (SELECT key FROM seen)
UNION ALL
SELECT {stored_cols.format(avail="'OUT_OF_STOCK' AS availability", qty="0::BIGINT AS availableQuantity")} FROM kept
WHERE key NOT IN (SELECT key FROM seen)
UNION ALL
SELECT {stored_cols.format(avail="availability", qty="availableQuantity")} FROM s WHERE key IS NULL
"""
