"""Catalog refresh driven by a stream of feed rows.

Rows arrive in micro-batches of any size, in arrival order; rows of a feed
day may arrive late, after rows of the next day. Each micro-batch is staged
under its batch id. A batch replayed after a restart is staged again only
when its earlier write never committed (uncommitted task output stays in
hidden temporary folders that readers skip); nothing is ever deleted.

Feed days are applied when the input has ended, so the catalog does not
depend on the order in which files or rows arrive. A caller that reads an
endless stream says when days are complete, with ``apply_days``. Days are
applied in ascending order, each once, and each becomes its own published
catalog version (see ``history_jobs.publish_days``). Rows that a later run
receives for a day already applied are also written to a report.

Restarting the stream with the same checkpoint location resumes from the
last committed micro-batch; together with the staging and the version
markers nothing is lost or applied twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.rules import DEFAULT_CONFIG, MappingConfig
from stockroom.operators.mapping import annotate_rows
from stockroom.plans.history_jobs import publish_days
from stockroom.sources.catalog_store import CatalogStore
from stockroom.sources.workspace import write_once


@dataclass
class StreamingRefresh:
    """State locations and settings of one streaming catalog refresh."""

    spark: SparkSession
    store: CatalogStore
    paths: DataFrame
    initial: DataFrame
    work_dir: str
    config: MappingConfig = DEFAULT_CONFIG

    @property
    def staging(self) -> str:
        return f"{self.work_dir}/staging"

    @property
    def late_report(self) -> str:
        return f"{self.work_dir}/arrived_after_apply"

    def _applied_through(self) -> dt.date | None:
        latest = self.store.latest()
        return dt.date.fromisoformat(latest.feed_day) if latest and latest.feed_day else None

    def _staged(self, schema) -> DataFrame | None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.staging)
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return None
        return self.spark.read.schema(schema).parquet(self.staging)

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stage one micro-batch."""
        applied = self._applied_through()
        if applied is not None:
            write_once(batch.where(F.col("feed_day") <= F.lit(applied)), f"{self.late_report}/batch={batch_id}")
        write_once(batch, f"{self.staging}/batch={batch_id}")

    def apply_days(self, schema, through: dt.date | None = None) -> None:
        """Apply all staged days not applied yet, or those up to ``through``."""
        staged = self._staged(schema)
        if staged is None:
            return
        applied = self._applied_through()
        pending = staged if applied is None else staged.where(F.col("feed_day") > F.lit(applied))
        if through is not None:
            pending = pending.where(F.col("feed_day") <= F.lit(through))
        days = [r["feed_day"] for r in pending.select("feed_day").distinct().orderBy("feed_day").collect()]
        if not days:
            return
        current = self.store.read()
        rows = staged.where(F.col("feed_day").isin(*[F.lit(d) for d in days])).drop("batch")
        annotated = annotate_rows(rows, self.paths)
        publish_days(self.store, annotated, current if current is not None else self.initial, days, self.config)


def run_stream(refresh: StreamingRefresh, source: DataFrame, checkpoint_location: str) -> DataFrame | None:
    """Read ``source`` (a streaming DataFrame) to its end, then apply the remaining days.

    Returns the newest published catalog.
    """
    writer = source.writeStream.foreachBatch(refresh.handle_batch).option("checkpointLocation", checkpoint_location)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    refresh.apply_days(source.schema)
    return refresh.store.read()


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
