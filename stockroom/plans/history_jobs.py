"""Replaying daily snapshots and the history of the catalog versions.

All versions of a replay come from one pass: feed rows of every day are
reduced to one event per (day, key), the events of a key are gathered, and
each version's record is derived from them (see ``version_states``). All
versions are then written by one job, partitioned by version, and published
oldest first. This replaces sequential read-merge-write cycles over the
whole catalog, one per day, by one shuffle on the key.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.rules import DEFAULT_CONFIG, MappingConfig
from stockroom.operators.mapping import annotate_rows
from stockroom.operators.merge import daily_choices, dedupe_stored, keyed_choices, new_records, stored_passthrough, version_states
from stockroom.plans.context import DEFAULT_DAY, CatalogData, as_date
from stockroom.plans.refresh_jobs import malformed_report, rejected_report
from stockroom.plans.report_jobs import refreshed_catalog
from stockroom.sources.catalog_store import CatalogStore
from stockroom.sources.workspace import run_folder


# Version 0's day when there is no feed day at all.
EMPTY_BASE_DAY = dt.date(1970, 1, 1)


def annotated_states(
    annotated: DataFrame,
    stored: DataFrame,
    days: list[dt.date],
    config: MappingConfig = DEFAULT_CONFIG,
    base_day: dt.date | None = None,
) -> DataFrame:
    """Per (version, key) states of applying the annotated rows of ``days`` in order to ``stored``."""
    if base_day is None:
        base_day = days[0] - dt.timedelta(days=1) if days else EMPTY_BASE_DAY
    choices = daily_choices(annotated, days, config) if days else keyed_choices(annotated, ["feed_day"], config)
    day_new = new_records(choices, ["feed_day"], config)
    return version_states(day_new, dedupe_stored(stored), days, base_day)


def catalog_states(
    data: CatalogData, stored: DataFrame, days: list[dt.date], base_day: dt.date | None = None
) -> DataFrame:
    """Per (version, key) states of applying the feed ``days`` of ``data`` in order to ``stored``."""
    rows_of_days = data.rows.where(F.col("feed_day").isin(*[F.lit(d) for d in days]))
    annotated = annotate_rows(rows_of_days, data.paths, data.resolved())
    return annotated_states(annotated, stored, days, data.config, base_day)


def publish_days(
    store: CatalogStore,
    annotated: DataFrame,
    stored: DataFrame,
    days: list[dt.date],
    config: MappingConfig = DEFAULT_CONFIG,
) -> DataFrame | None:
    """Apply the annotated rows of ``days`` in order to ``stored``; publish one version per day.

    All versions are written by one job into a batch folder, partitioned by
    version, and the reject and malformed-size reports of all the days by
    one job each. Only then are all versions published, with one marker: a
    stop leaves the catalog as it was. Returns the newest catalog.
    """
    if not days:
        return store.read()
    name = uuid.uuid4().hex[:12]
    batch = store.batch_path(name)
    annotated = annotated.where(F.col("feed_day").isin(*[F.lit(d) for d in days]))
    annotated = annotated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        states = annotated_states(annotated, stored, days, config)
        versions = states.where((F.col("version") > 0) & F.col("rec").isNotNull()).select("version", "rec.*")
        passthrough = stored_passthrough(stored).select(
            F.explode(F.sequence(F.lit(1), F.lit(len(days)))).alias("version"), "rec.*"
        )
        versions.unionByName(passthrough).write.partitionBy("version").parquet(f"{batch}/catalog")
        rejected_report(annotated).write.parquet(f"{batch}/rejected")
        malformed_report(annotated).write.parquet(f"{batch}/malformed_sizes")
    finally:
        annotated.unpersist()
    versions = [(f"{batch}/catalog/version={i}", {"feed_day": day.isoformat()}) for i, day in enumerate(days, start=1)]
    store.publish_batch(name, versions, {"rejected": f"{batch}/rejected", "malformed_sizes": f"{batch}/malformed_sizes"})
    return store.read()


def replay_into_store(
    spark: SparkSession,
    data: CatalogData,
    store: CatalogStore,
    stored: DataFrame,
    days: list[dt.date],
) -> DataFrame | None:
    """Apply the feed ``days`` of ``data`` in order to ``stored`` and publish one version per day."""
    return publish_days(store, data.annotated(), stored, days, data.config)


def replay_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every daily snapshot in date order to the stored catalog."""
    data = CatalogData(spark, data_dir)
    store = CatalogStore(spark, run_folder(spark, "catalog"))
    final = replay_into_store(spark, data, store, data.stored, data.feed_days())
    return final if final is not None else data.stored


def undo_feed_day(
    spark: SparkSession, data: CatalogData, store: CatalogStore, before: DataFrame, day: str | dt.date
) -> DataFrame:
    """Publish the catalog as if ``day`` had never been applied.

    ``before`` is the catalog as it stood before that day. The later days are
    applied to it again, each as a new version; versions that are already
    published stay as they are, and the newest of them is current until all
    new ones are written.
    """
    later = [d for d in data.feed_days() if d > as_date(day)]
    if later:
        return replay_into_store(spark, data, store, before, later)
    return store.read(store.write(before, {"undone": as_date(day).isoformat()}))


def resume_refresh(spark: SparkSession, data: CatalogData, store: CatalogStore, initial: DataFrame) -> DataFrame:
    """Continue a stopped daily refresh from the newest published version.

    Versions that were never published (a stop during their write) are
    ignored; the days after the committed one are applied in order, each
    committed as its own version. With no committed version the refresh
    starts from ``initial``. Running it again after it finished applies
    nothing.
    """
    committed = store.latest()
    days = data.feed_days()
    if committed is None:
        return replay_into_store(spark, data, store, initial, days)
    done = as_date(committed.feed_day)
    remaining = [d for d in days if d > done]
    current = store.read(committed)
    return replay_into_store(spark, data, store, current, remaining) if remaining else current


def _history(spark: SparkSession, data_dir: str) -> tuple[CatalogData, DataFrame, DataFrame]:
    data = CatalogData(spark, data_dir)
    states = catalog_states(data, data.stored, data.feed_days())
    passthrough = stored_passthrough(data.stored)
    return data, states, passthrough


def _passthrough_versions(passthrough: DataFrame, days: list[dt.date]) -> DataFrame:
    """Pass-through stored rows as they appear in every version after a feed day."""
    versions = F.array(*[F.lit(d) for d in days])
    return passthrough.select(F.explode(versions).alias("feed_day"), "rec")


def availability_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock status of every product in each daily catalog version."""
    data, states, passthrough = _history(spark, data_dir)
    main = states.where((F.col("version") > 0) & F.col("rec").isNotNull()).select("feed_day", "rec")
    both = main.unionByName(_passthrough_versions(passthrough, data.feed_days()))
    return both.select(
        "feed_day",
        F.col("rec.id").alias("id"),
        F.col("rec.availability").alias("availability"),
        F.col("rec.availableQuantity").alias("availableQuantity"),
    )


def daily_catalog_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and stock state of the catalog after each daily refresh."""
    data, states, passthrough = _history(spark, data_dir)
    has_rec, has_prev = F.col("rec").isNotNull(), F.col("prev").isNotNull()
    per_day = (
        states.where(F.col("version") > 0)
        .groupBy("feed_day")
        .agg(
            F.count(F.when(has_rec, 1)).alias("products"),
            F.count(F.when(has_rec & (F.col("rec.availability") == "IN_STOCK"), 1)).alias("in_stock"),
            F.count(F.when(has_rec & ~has_prev, 1)).alias("inserted"),
            F.count(F.when(F.col("has_new") & has_prev, 1)).alias("replaced"),
            F.count(F.when(has_prev & ~F.col("seen"), 1)).alias("retired"),
            F.count(F.when(has_prev & F.col("seen") & ~F.col("has_new"), 1)).alias("kept"),
        )
    )
    extra = _passthrough_versions(passthrough, data.feed_days()).groupBy("feed_day").agg(
        F.count(F.lit(1)).alias("p_products"),
        F.count(F.when(F.col("rec.availability") == "IN_STOCK", 1)).alias("p_in_stock"),
    )
    out = per_day.join(extra, "feed_day", "left")
    z = F.lit(0)
    return out.select(
        "feed_day",
        (F.col("products") + F.coalesce("p_products", z)).cast("bigint").alias("products"),
        (F.col("in_stock") + F.coalesce("p_in_stock", z)).cast("bigint").alias("in_stock"),
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("replaced").cast("bigint").alias("replaced"),
        F.col("retired").cast("bigint").alias("retired"),
        F.col("kept").cast("bigint").alias("kept"),
    )


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of sale or list price from one catalog version to the next."""
    _, states, _ = _history(spark, data_dir)
    p, op = F.col("rec.priceInfo.price"), F.col("prev.priceInfo.price")
    o, oo = F.col("rec.priceInfo.originalPrice"), F.col("prev.priceInfo.originalPrice")
    both = (F.col("version") > 0) & F.col("rec").isNotNull() & F.col("prev").isNotNull()
    return states.where(both & (_differs(p, op) | _differs(o, oo))).select(
        "feed_day",
        F.col("rec.id").alias("id"),
        op.alias("old_price"),
        p.alias("new_price"),
        oo.alias("old_original_price"),
        o.alias("new_original_price"),
    )


def stock_outs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that go out of stock from one catalog version to the next, and why."""
    _, states, _ = _history(spark, data_dir)
    was_in = F.col("prev.availability") == "IN_STOCK"
    now_in = F.coalesce(F.col("rec.availability") == "IN_STOCK", F.lit(False))
    cause = F.when(~F.col("seen"), F.lit("retired")).otherwise(F.lit("no_stock"))
    return states.where((F.col("version") > 0) & F.col("rec").isNotNull() & was_in & ~now_in).select(
        "feed_day", F.col("rec.id").alias("id"), cause.alias("cause")
    )


def catalog_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each product's stock and price across the versions."""
    data, states, passthrough = _history(spark, data_dir)
    present = states.where(F.col("rec").isNotNull()).select("key", "version", "feed_day", "rec")
    extra = _passthrough_versions(passthrough, data.feed_days()).select(
        F.lit(None).cast("bigint").alias("key"), F.lit(1).alias("version"), "feed_day", "rec"
    )
    present = present.unionByName(extra)
    ident = F.coalesce(F.col("key").cast("string"), F.concat(F.lit("id:"), F.col("rec.id")))
    value = F.struct(
        F.col("rec.availability").alias("availability"),
        F.col("rec.availableQuantity").alias("availableQuantity"),
        F.col("rec.priceInfo.price").alias("price"),
        F.col("rec.priceInfo.originalPrice").alias("original_price"),
    )
    v = present.select(ident.alias("ident"), "feed_day", F.col("rec.id").alias("id"), value.alias("value"))
    w = Window.partitionBy("ident").orderBy("feed_day")
    starts = v.withColumn("prev_value", F.lag("value").over(w)).where(
        F.col("prev_value").isNull() | _differs(F.col("value"), F.col("prev_value"))
    )
    intervals = starts.withColumn("valid_to", F.lead("feed_day").over(w))
    return intervals.select(
        "id",
        F.col("feed_day").alias("valid_from"),
        "valid_to",
        "value.availability",
        "value.availableQuantity",
        "value.price",
        "value.original_price",
    )


def export_catalog_json_job(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """The refreshed catalog as one JSON document per product, written as a new export version."""
    catalog = refreshed_catalog(spark, data_dir, day)
    docs = catalog.select(F.to_json(F.struct(*catalog.columns)).alias("value"))
    store = CatalogStore(spark, run_folder(spark, "catalog-export"), fmt="text")
    version = store.write(docs, {"feed_day": as_date(day).isoformat()}, conform=False)
    written = spark.read.text(version.path)
    return written.select(F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("json"))
