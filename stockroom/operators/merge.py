"""One record per key on each side, and the snapshot merge.

The merge rule: a key with a new record gets it whole; a stored key with no
feed row at all on the day is retired (OUT_OF_STOCK, quantity 0, every other
field untouched); a stored key whose rows were all rejected stays unchanged.

Each side is first reduced to one row per key by an aggregation (partial on
the map side, so a catch-all key holding a large share of the rows collapses
before the shuffle). Both sides then come out hash-partitioned on the key and
the full outer join needs no further exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.rules import DEFAULT_CONFIG, MappingConfig, cell, integer_text
from stockroom.functions.schema import CATALOG_COLUMNS, DEDUPE_ORDER
from stockroom.operators.mapping import accepted, catalog_columns
from stockroom.sources.feeds import conform_stored

OUT_OF_STOCK = "OUT_OF_STOCK"
#: Feed days that are reduced side by side, in columns of their own.
DAYS_ABREAST = 8


def selection_struct(config: MappingConfig = DEFAULT_CONFIG) -> Column:
    """What the smallest-row rule compares, followed by what the record needs.

    Rows equal in every compared text (null read as '') are told apart by
    which configured columns are missing: a row with a filled column wins
    over one where it is null, in column order.
    """
    nulls = F.struct(*[F.col(c).isNull().alias(c) for c in config.profiled_columns])
    return F.struct(
        *[cell(c).alias(c) for c in (*DEDUPE_ORDER, *config.extra_columns)],
        nulls.alias("nulls"),
        F.col("categories"),
    )


def keyed_choices(annotated: DataFrame, by: list[str], config: MappingConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (by..., key) over rows that have a key, rejected or not.

    ``chosen`` is the smallest accepted row (null when every row of the key
    was rejected) and ``rows`` counts the accepted rows.
    """
    keyed = annotated.where(F.col("key").isNotNull())
    ok = accepted()
    return keyed.groupBy(*by, "key").agg(
        F.min(F.when(ok, selection_struct(config))).alias("chosen"),
        F.count(F.when(ok, F.lit(1))).alias("rows"),
    )


def daily_choices(annotated: DataFrame, days: list[dt.date], config: MappingConfig = DEFAULT_CONFIG) -> DataFrame:
    """(feed_day, key, chosen) as ``keyed_choices`` finds them for the feed ``days``, with all days of a key in one place.

    The days stand side by side while rows are reduced, so one shuffle on the
    key serves both this step and those that go through a key's days. Only
    when there are more than ``DAYS_ABREAST`` do they come in several blocks.
    """
    place = F.array_position(F.array(*[F.lit(d) for d in days]), F.col("feed_day")) - 1
    rows = annotated.where(F.col("key").isNotNull() & F.col("feed_day").isin(*[F.lit(d) for d in days])).select(
        "key",
        "feed_day",
        F.floor(place / DAYS_ABREAST).alias("block"),
        (place % DAYS_ABREAST).alias("slot"),
        F.when(accepted(), selection_struct(config)).alias("candidate"),
    )
    slots = range(min(len(days), DAYS_ABREAST))
    found = []
    for i in slots:
        found.append(F.max(F.when(F.col("slot") == i, F.col("feed_day"))).alias(f"day{i}"))
        found.append(F.min(F.when(F.col("slot") == i, F.col("candidate"))).alias(f"chosen{i}"))
    by = ["key"] if len(days) <= DAYS_ABREAST else ["key", "block"]
    abreast = F.array(*[F.struct(F.col(f"day{i}").alias("feed_day"), F.col(f"chosen{i}").alias("chosen")) for i in slots])
    choices = rows.groupBy(*by).agg(*found).select("key", F.inline(abreast))
    return choices.where(F.col("feed_day").isNotNull()).select("feed_day", "key", "chosen")


def chosen_rows(choices: DataFrame, by: list[str]) -> DataFrame:
    """The chosen feed rows of keys that have one, flattened back to feed columns."""
    return choices.where(F.col("chosen").isNotNull()).select(*by, "key", "rows", "chosen.*")


def chosen_records(choices: DataFrame, by: list[str], config: MappingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored-shape records of the chosen rows: (by..., key, 32 fields)."""
    return chosen_rows(choices, by).select(*by, "key", *catalog_columns(config))


def new_records(choices: DataFrame, by: list[str], config: MappingConfig = DEFAULT_CONFIG) -> DataFrame:
    """(by..., key, new): the new record, or null for a key seen only in rejected rows."""
    flat = choices.select(*by, "key", F.col("chosen").isNotNull().alias("has_new"), "chosen.*")
    record = F.struct(*catalog_columns(config))
    return flat.select(*by, "key", F.when(F.col("has_new"), record).alias("new"))


def stored_keyed(stored: DataFrame) -> DataFrame:
    """Stored rows with their integer key (null when the id is not an integer)."""
    s = conform_stored(stored)
    return s.select(integer_text(F.col("id")).alias("key"), F.struct(*CATALOG_COLUMNS).alias("rec"))


def dedupe_stored(stored: DataFrame) -> DataFrame:
    """(key, rec, copies): one stored record per integer id.

    The kept record is the smallest by title, description, price, list price,
    quantity, availability and breadcrumbs (nulls first), then by the whole
    record so that the choice never depends on input order.
    """
    rec = F.col("rec")
    # fields that are compared first, under short names; none is shuffled twice
    first = {"title": "t", "description": "d", "availableQuantity": "q", "availability": "a", "categories": "c"}
    order = F.struct(
        rec["title"].alias("t"),
        rec["description"].alias("d"),
        rec["priceInfo"]["price"].alias("p"),
        rec["priceInfo"]["originalPrice"].alias("o"),
        rec["availableQuantity"].alias("q"),
        rec["availability"].alias("a"),
        rec["categories"].alias("c"),
        *[rec[name].alias(name) for name in CATALOG_COLUMNS if name not in first],
    )
    keyed = stored_keyed(stored).where(F.col("key").isNotNull())
    kept = F.struct(*[F.col(f"kept.{first.get(name, name)}").alias(name) for name in CATALOG_COLUMNS])
    return keyed.groupBy("key").agg(F.min(order).alias("kept"), F.count(F.lit(1)).alias("copies")).select(
        "key", kept.alias("rec"), "copies"
    )


def stored_passthrough(stored: DataFrame) -> DataFrame:
    """Stored rows whose id is not an integer: they pass every refresh unchanged."""
    return stored_keyed(stored).where(F.col("key").isNull()).select("rec")


def retire(rec: Column) -> Column:
    return rec.withField("availability", F.lit(OUT_OF_STOCK)).withField(
        "availableQuantity", F.lit(0).cast("bigint")
    )


def merge_day(stored_dedup: DataFrame, day_new: DataFrame) -> DataFrame:
    """(key, rec, change) for every key of either side.

    ``stored_dedup`` has (key, rec); ``day_new`` has (key, new) for every key
    of the day's rows, ``new`` null when all rows of the key were rejected.
    change is insert, replace, keep or retire; a key that is neither stored
    nor accepted gets a null record.
    """
    s = stored_dedup.select("key", F.col("rec").alias("stored"))
    n = day_new.select("key", "new", F.lit(True).alias("seen"))
    j = s.join(n, "key", "full")
    has_new = F.col("new").isNotNull()
    has_stored = F.col("stored").isNotNull()
    seen = F.coalesce(F.col("seen"), F.lit(False))
    change = (
        F.when(has_new & ~has_stored, F.lit("insert"))
        .when(has_new, F.lit("replace"))
        .when(has_stored & seen, F.lit("keep"))
        .when(has_stored, F.lit("retire"))
    )
    rec = F.when(has_new, F.col("new")).when(seen, F.col("stored")).otherwise(retire(F.col("stored")))
    return j.select("key", rec.alias("rec"), change.alias("change"), F.col("stored"))


def merged_catalog(merged: DataFrame, passthrough: DataFrame) -> DataFrame:
    """The 32-field catalog of a merge, including pass-through stored rows."""
    return merged.where(F.col("rec").isNotNull()).select("rec.*").unionByName(passthrough.select("rec.*"))


def version_states(
    day_new: DataFrame,
    stored_dedup: DataFrame,
    feed_days: list[dt.date],
    base_day: dt.date,
) -> DataFrame:
    """Every catalog version of a replay, computed in one pass per key.

    ``day_new`` has (feed_day, key, new) for every key seen on a day. For the
    version after feed day d the record of a key is its last accepted record
    up to d (else its stored record), retired when some feed day after that
    record and up to d did not list the key at all. This equals applying the
    daily refreshes one after another, without re-reading the catalog each
    day.

    The events of a key (at most one per day) are gathered into a map by
    day. Each version looks up its record there, by the last day up to its
    own that has an accepted one, so that the versions, which hold several
    times the data of the events, are neither shuffled nor sorted.

    Returns (version, feed_day, key, rec, seen, has_new, prev) where version
    0 is the stored catalog on ``base_day``, ``seen``/``has_new`` say whether
    the key had rows / an accepted row on that day and ``prev`` is the
    record of the version before.
    """
    events = day_new.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("feed_day"), F.struct(F.col("new").alias("new"))))).alias(
            "events"
        )
    )
    s = stored_dedup.select("key", F.col("rec").alias("stored"))
    seen_days = F.coalesce(F.map_keys("events"), F.array().cast("array<date>"))
    all_days = F.array(*[F.lit(d) for d in feed_days]).cast("array<date>")
    j = s.join(events, "key", "full").select(
        "key",
        "stored",
        "events",
        seen_days.alias("seen_days"),
        F.filter(seen_days, lambda d: F.element_at("events", d)["new"].isNotNull()).alias("new_days"),
        F.array_except(all_days, seen_days).alias("missing_days"),
    )
    days = [base_day, *feed_days]
    versions = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(b).cast("date").alias("before")) for d, b in zip(days, [None, *days])])
    x = j.select("*", F.posexplode(versions).alias("version", "at"))

    def last(listed: str, day: Column) -> Column:
        return F.array_max(F.filter(listed, lambda d: d <= day))

    def state(day: Column) -> Column:
        """The day of the record that counts on a day, and whether it is retired by then."""
        new, missing = last("new_days", day), last("missing_days", day)
        return F.struct(new.alias("new_day"), (missing.isNotNull() & (new.isNull() | (missing > new))).alias("retired"))

    x = x.withColumns({"now": state(F.col("at.day")), "then": state(F.col("at.before"))})

    def base(at: str) -> Column:
        return F.coalesce(F.element_at("events", F.col(f"{at}.new_day"))["new"], F.col("stored"))

    x = x.select(
        "version",
        F.col("at.day").alias("feed_day"),
        "key",
        base("now").alias("base"),
        F.col("now.retired").alias("retired"),
        F.array_contains("seen_days", F.col("at.day")).alias("seen"),
        F.array_contains("new_days", F.col("at.day")).alias("has_new"),
        F.when(F.col("version") > 0, base("then")).alias("base_before"),
        F.col("then.retired").alias("retired_before"),
    )

    def record(rec: str, retired: str) -> Column:
        return F.when(F.col(rec).isNotNull(), F.when(F.col(retired), retire(F.col(rec))).otherwise(F.col(rec)))

    return x.select(
        "version", "feed_day", "key", record("base", "retired").alias("rec"), "seen", "has_new", record("base_before", "retired_before").alias("prev")
    )
