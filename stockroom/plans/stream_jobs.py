"""Jobs that read the product feed table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.plans.context import CatalogData
from stockroom.sources.catalog_store import CatalogStore
from stockroom.sources.workspace import run_folder
from stockroom.streaming.refresh_stream import StreamingRefresh, run_stream, stream_source
from stockroom.streaming.stock_stream import StockStream


def _feed_stream(data: CatalogData) -> DataFrame:
    # a glob lets the file source take the table whether it is one file or a folder
    return stream_source(data.spark, f"{data.data_dir.rstrip('/')}/product_rows.parquet*", data.rows.schema)


def stream_catalog_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed rows as a stream and keep a versioned catalog current."""
    data = CatalogData(spark, data_dir)
    work = run_folder(spark, "catalog-stream")
    refresh = StreamingRefresh(spark, CatalogStore(spark, f"{work}/catalog"), data.paths, data.stored, work)
    source = _feed_stream(data)
    return run_stream(refresh, source, f"{work}/checkpoint")


def live_stock_state_job(spark: SparkSession, data_dir: str, silent_after: str = "48 hours") -> DataFrame:
    """Read the feed rows as a stream and return every product's stock, with those that fell silent."""
    stream = StockStream(_feed_stream(CatalogData(spark, data_dir)), run_folder(spark, "stock-stream"), silent_after)
    for query in stream.start(availableNow=True):
        query.awaitTermination()
    return stream.stock()
