"""The current stock of every product from an endless stream of feed rows.

Two queries read the stream. One keeps, for every product, the row that tells
its current stock and the time of its last row. Both are maxima, so late rows,
repeats and the size of micro-batches make no difference, and no row is ever
too late. The other sees a product's rows as a session that ends when nothing
has come for a while: as soon as the stream's time has passed that end, the
session comes out as a notice that the product has fallen silent.

Changed products are written once for each micro-batch, so after a stop the
queries go on from their checkpoints without losing or repeating anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.functions.rules import cell, integer_text, merge_key, stock_status
from stockroom.sources.workspace import write_once


def _usable(rows: DataFrame) -> DataFrame:
    """Key, quantity and times of all rows; the key is null where a row cannot be used."""
    quantity = integer_text(cell("inventory"))
    key = F.when(quantity.isNotNull(), merge_key(F.col("productCode")))
    return rows.select(key.alias("key"), quantity.alias("quantity"), "feed_day", "received_at")


@dataclass(frozen=True)
class StockStream:
    """Stock kept under ``work_dir`` from ``source``, a streaming table of feed rows."""

    source: DataFrame
    work_dir: str
    silent_after: str = "48 hours"

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start both queries with a trigger such as ``availableNow=True``."""
        rows = _usable(self.source)
        # of rows of the same day and time the smallest quantity counts; ~ turns the order round
        current = F.max(F.struct("feed_day", "received_at", F.bitwise_not("quantity").alias("turned")))
        states = rows.groupBy("key").agg(current.alias("current"), F.max("received_at").alias("last_received"))
        keep = states.writeStream.outputMode("update").foreachBatch(lambda batch, number: write_once(batch, f"{self.work_dir}/states/batch={number}"))
        # rows that cannot be used drive the stream's time too; a filter on the key alone would be applied before that
        usable = F.when(F.col("received_at").isNotNull(), F.col("key")).isNotNull()
        timed = rows.withWatermark("received_at", "0 seconds").where(usable)
        sessions = timed.groupBy(F.session_window("received_at", self.silent_after).alias("session"), "key").agg(F.max("received_at").alias("last_received"))
        notices = sessions.select("key", "last_received", F.col("session.end").alias("silent_from"))
        tell = notices.writeStream.outputMode("append").format("parquet").option("path", f"{self.work_dir}/notices")
        return [
            query.option("checkpointLocation", f"{self.work_dir}/checkpoints/{name}").trigger(**trigger).start()
            for name, query in (("states", keep), ("notices", tell))
        ]

    def stock(self) -> DataFrame:
        """The stock as of the last micro-batch: one row per product."""
        schema = "key bigint, current struct<feed_day: date, received_at: timestamp, turned: bigint>, last_received timestamp"
        states = self.source.sparkSession.read.schema(schema).parquet(f"{self.work_dir}/states")
        latest = states.agg(F.max("last_received").alias("latest"))
        states = states.where("key is not null").groupBy("key").agg(F.max("current").alias("current"), F.max("last_received").alias("last_received"))
        quantity = F.bitwise_not("current.turned")
        return states.crossJoin(F.broadcast(latest)).select(
            "key",
            F.col("current.feed_day").alias("last_day"),
            quantity.alias("quantity"),
            stock_status(quantity).alias("availability"),
            "last_received",
            (F.col("last_received") < F.col("latest") - F.expr(f"interval {self.silent_after}")).alias("silent"),
        )

    def notices(self) -> DataFrame:
        """Every time a product fell silent: key, last_received, silent_from."""
        return self.source.sparkSession.read.schema("key bigint, last_received timestamp, silent_from timestamp").parquet(f"{self.work_dir}/notices")
