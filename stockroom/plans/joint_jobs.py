"""One catalog of the products of both shops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.merge import dedupe_stored, stored_passthrough
from stockroom.plans.context import CatalogData
from stockroom.plans.history_jobs import replay_into_store
from stockroom.plans.outlet_jobs import OutletData
from stockroom.sources.catalog_store import CatalogStore
from stockroom.sources.workspace import run_folder


def join_catalogs(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records of two catalogs, one for each integer id.

    A record is taken whole. Where both catalogs have an id, the first one's
    record counts unless only the second's is in stock. Rows whose id is no
    integer all stay.
    """
    one = dedupe_stored(first).select("key", F.col("rec").alias("one"))
    two = dedupe_stored(second).select("key", F.col("rec").alias("two"))

    def in_stock(rec: str) -> Column:
        return F.coalesce(F.col(f"{rec}.availability") == "IN_STOCK", F.lit(False))

    only_second = F.col("one").isNull() | (in_stock("two") & ~in_stock("one"))
    joined = one.join(two, "key", "full").select(F.when(only_second, F.col("two")).otherwise(F.col("one")).alias("rec"))
    return joined.unionByName(stored_passthrough(first)).unionByName(stored_passthrough(second)).select("rec.*")


def joint_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring both shops' catalogs up to date, each in its own store, and publish their union in a third."""
    catalogs = []
    for name, data in (("shop", CatalogData(spark, data_dir)), ("outlet", OutletData(spark, data_dir))):
        current = replay_into_store(spark, data, CatalogStore(spark, run_folder(spark, f"catalog-{name}")), data.stored, data.feed_days())
        catalogs.append(data.stored if current is None else current)
    store = CatalogStore(spark, run_folder(spark, "catalog-joint"))
    return store.read(store.write(join_catalogs(*catalogs), {"source": "shop and outlet"}))
