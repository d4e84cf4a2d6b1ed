"""Lazy access to the tables of one data folder and the steps most jobs share."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.rules import DEFAULT_CONFIG, MappingConfig
from stockroom.operators.hierarchy import CategoryWalk, dedupe_categories, walk_categories
from stockroom.operators.mapping import annotate_rows, resolved_cells, with_feed_columns
from stockroom.operators.merge import chosen_records, dedupe_stored, keyed_choices, new_records
from stockroom.sources.feeds import read_table, scan_catalog, scan_categories

DEFAULT_DAY = dt.date(2026, 3, 1)


# Walks of the category trees delivered so far in this process. A tree is a
# small table of few files, so looking at their state costs little.
_WALKS: dict[tuple, CategoryWalk] = {}


def file_states(df: DataFrame) -> tuple[tuple[str, int, int] | None, ...]:
    """Path, size and modification time of each file behind a table, None for one that is gone."""
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    states = []
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(name)
        files = path.getFileSystem(conf)
        status = files.getFileStatus(path) if files.exists(path) else None
        states.append(status and (name, status.getLen(), status.getModificationTime()))
    return tuple(states)


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


class CatalogData:
    """The feeds of one data folder, read lazily; shared steps computed once."""

    def __init__(self, spark: SparkSession, data_dir: str, config: MappingConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.data_dir = data_dir
        self.config = config
        self._resolved: dict[dt.date | None, DataFrame] = {}

    @cached_property
    def rows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "product_rows")

    @cached_property
    def nodes(self) -> DataFrame:
        return scan_categories(read_table(self.spark, self.data_dir, "category_nodes"))

    @cached_property
    def stored(self) -> DataFrame:
        return scan_catalog(read_table(self.spark, self.data_dir, "catalog_snapshot"))

    @cached_property
    def feed_lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "feed_lines")

    @cached_property
    def walk(self) -> CategoryWalk:
        """The category tree, walked once for each delivery while the stored walk is there."""
        key = (self.spark.sparkContext.applicationId, file_states(self.nodes))
        if not key[1] or key not in _WALKS or None in file_states(_WALKS[key].state):
            _WALKS[key] = walk_categories(dedupe_categories(self.nodes))
        return _WALKS[key]

    @cached_property
    def paths(self) -> DataFrame:
        return self.walk.paths()

    def day_rows(self, day: str | dt.date | None) -> DataFrame:
        if day is None:
            return self.rows
        return self.rows.where(F.col("feed_day") == F.lit(as_date(day)))

    def resolved(self, day: str | dt.date | None = None) -> DataFrame:
        """Breadcrumbs of the category cells of one day's rows (or all), computed once for each."""
        k = None if day is None else as_date(day)
        if k not in self._resolved:
            self._resolved[k] = resolved_cells(with_feed_columns(self.day_rows(k)), self.paths)
        return self._resolved[k]

    def annotated(self, day: str | dt.date | None = None) -> DataFrame:
        """Feed rows (of one day, or all) with key, breadcrumbs and problem flags."""
        return annotate_rows(self.day_rows(day), self.paths, self.resolved(day))

    def choices(self, day: str | dt.date | None = None) -> DataFrame:
        """One row per (feed_day, key) of the rows that have a key."""
        return keyed_choices(self.annotated(day), ["feed_day"], self.config)

    def records(self, day: str | dt.date | None = None) -> DataFrame:
        """(feed_day, key, 32 stored fields) of the rows chosen per day and key."""
        return chosen_records(self.choices(day), ["feed_day"], self.config)

    def day_new(self, day: str | dt.date | None = None) -> DataFrame:
        """(feed_day, key, new) for every key seen; ``new`` null when all its rows were rejected."""
        return new_records(self.choices(day), ["feed_day"], self.config)

    @cached_property
    def stored_dedup(self) -> DataFrame:
        return dedupe_stored(self.stored)

    def feed_days(self) -> list[dt.date]:
        """The distinct feed days, ascending (a handful of values)."""
        return [r[0] for r in self.rows.select("feed_day").distinct().orderBy("feed_day").collect()]
