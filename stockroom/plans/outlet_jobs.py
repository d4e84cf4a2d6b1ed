"""Jobs for the outlet, a shop whose category tree is delivered anew each day.

A feed row's category codes mean what the tree of its own feed day says. The
trees of all days are walked together, as one forest.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.rules import category_cell, category_code_list, merge_key
from stockroom.operators.hierarchy import resolve_category_cells, walk_daily_trees
from stockroom.operators.merge import chosen_rows
from stockroom.plans.context import CatalogData, as_date
from stockroom.plans.history_jobs import replay_into_store, undo_feed_day
from stockroom.sources.catalog_store import CatalogStore
from stockroom.sources.feeds import read_table, scan_catalog
from stockroom.sources.workspace import run_folder

UNDONE_DAY = dt.date(2026, 4, 2)


class OutletData(CatalogData):
    """The outlet's feeds; ``paths`` has a feed day, and so rows resolve in their own day's tree."""

    @cached_property
    def rows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "outlet_rows")

    @cached_property
    def stored(self) -> DataFrame:
        return scan_catalog(read_table(self.spark, self.data_dir, "outlet_catalog"))

    @cached_property
    def trees(self) -> DataFrame:
        """One row per feed day and code: the smallest name and parent."""
        nodes = read_table(self.spark, self.data_dir, "outlet_nodes").na.fill("", ["code", "name", "super_category"])
        best = F.min(F.struct("name", "super_category")).alias("best")
        return nodes.groupBy("feed_day", "code").agg(best).select("feed_day", "code", "best.*")

    @cached_property
    def paths(self) -> DataFrame:
        return walk_daily_trees(self.trees)

    def listed(self) -> DataFrame:
        """(feed_day, key, cell, categories) of the row kept per day and key."""
        kept = chosen_rows(self.choices(), ["feed_day"])
        return kept.select("feed_day", "key", category_cell("category", "categoryGallery").alias("cell"), "categories")


def category_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose breadcrumbs differ from the day before, and whether their codes or the tree changed."""
    earlier = Window.partitionBy("key").orderBy("feed_day")
    before = F.lag(F.struct("feed_day", "cell", "categories")).over(earlier)
    pairs = OutletData(spark, data_dir).listed().withColumn("before", before)
    moved = (F.col("before.feed_day") == F.date_sub("feed_day", 1)) & (F.col("before.categories") != F.col("categories"))
    return pairs.where(moved).select(
        "feed_day",
        "key",
        F.col("before.categories").alias("old_categories"),
        F.col("categories").alias("new_categories"),
        F.when(F.col("before.cell") != F.col("cell"), "codes").otherwise("tree").alias("cause"),
    )


def stale_breadcrumb_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products whose breadcrumbs are not those of the newest tree, with the list it gives.

    A product's codes are those of its last accepted record. The repaired list
    is null when one of them no longer resolves.
    """
    data = OutletData(spark, data_dir)
    newest = data.trees.agg(F.max("feed_day")).first()[0]
    codes = data.listed().groupBy("key").agg(F.max_by("cell", "feed_day").alias("cell"))
    current = resolve_category_cells(codes.select("cell").distinct(), data.paths.where(F.col("feed_day") == newest))
    repaired = codes.join(current, "cell").select("key", F.col("categories").alias("repaired"))
    stored = data.stored_dedup.select("key", "rec.id", F.col("rec.categories").alias("stored_categories"))
    both = stored.join(repaired, "key")
    return both.where(~F.col("stored_categories").eqNullSafe(F.col("repaired"))).select("id", "stored_categories", "repaired")


def tree_edits(trees: DataFrame) -> DataFrame:
    """(feed_day, code, edit, old_value, new_value) between each day's tree and that of the day before."""
    days = trees.select("feed_day").distinct()
    compared = days.join(days.select(F.date_add("feed_day", 1).alias("feed_day")), "feed_day")
    new = trees.select("feed_day", "code", F.struct("name", "super_category").alias("new"))
    old = trees.select(F.date_add("feed_day", 1).alias("feed_day"), "code", F.struct("name", "super_category").alias("old"))
    both = old.join(new, ["feed_day", "code"], "full").join(compared, "feed_day")

    def edit(name: str, happened: str, field: str = "name") -> Column:
        values = F.col(f"old.{field}").alias("old_value"), F.col(f"new.{field}").alias("new_value")
        return F.when(F.expr(happened), F.struct(F.lit(name).alias("edit"), *values))

    edits = F.array(
        edit("added", "old is null"),
        edit("removed", "new is null"),
        edit("renamed", "old.name != new.name"),
        edit("moved", "old.super_category != new.super_category", "super_category"),
    )
    return both.select("feed_day", "code", F.explode(F.array_compact(edits)).alias("e")).select("feed_day", "code", "e.*")


def tree_edit_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edit of the category tree from one day to the next, and how many listed products lie below it."""
    data = OutletData(spark, data_dir)
    # A removed node is only in the tree of the day before.
    tree_day = F.when(F.col("edit") == "removed", F.date_sub("feed_day", 1)).otherwise(F.col("feed_day"))
    edits = tree_edits(data.trees).withColumn("tree_day", tree_day)
    below = data.paths.select(
        F.col("feed_day").alias("tree_day"), F.col("code").alias("listed"), F.explode(F.array_distinct("visited")).alias("code")
    )
    cells = data.rows.select(
        "feed_day", merge_key(F.col("productCode")).alias("key"), category_cell("category", "categoryGallery").alias("cell")
    )
    listings = cells.where("key is not null").distinct().select("feed_day", "key", F.explode(category_code_list(F.col("cell"))).alias("listed"))
    edited = edits.select("feed_day", "code", "tree_day").distinct()
    products = (
        edited.join(below, ["tree_day", "code"])
        .join(listings, ["feed_day", "listed"])
        .groupBy("feed_day", "code")
        .agg(F.count_distinct("key").alias("products"))
    )
    return edits.join(products, ["feed_day", "code"], "left").select(
        "feed_day", "code", "edit", "old_value", "new_value", F.coalesce("products", F.lit(0)).cast("bigint").alias("products")
    )


def undo_feed_day_job(spark: SparkSession, data_dir: str, day: str | dt.date = UNDONE_DAY) -> DataFrame:
    """The outlet's catalog after all its feed days but one."""
    data = OutletData(spark, data_dir)
    store = CatalogStore(spark, run_folder(spark, "catalog"))
    earlier = [d for d in data.feed_days() if d < as_date(day)]
    before = replay_into_store(spark, data, store, data.stored, earlier) if earlier else data.stored
    return undo_feed_day(spark, data, store, before, day)
