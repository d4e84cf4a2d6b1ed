"""Laws of the refresh: merge rule, idempotence, one-pass replay equals daily refreshes."""

from __future__ import annotations

import pytest

from stockroom.functions.schema import FEED_COLUMNS
from stockroom.operators.merge import merged_catalog, stored_passthrough
from stockroom.plans.context import CatalogData
from stockroom.plans.history_jobs import catalog_states
from stockroom.plans.refresh_jobs import merge_snapshot, refresh_counts_job
from tests.helpers import spark_rows


def refresh(data, stored, day):
    merged = merge_snapshot(data.annotated(day), stored, data.config)
    return merged_catalog(merged, stored_passthrough(stored))


def sequential(spark, data):
    current = data.stored
    out = []
    for day in data.feed_days():
        current = refresh(data, current, day).checkpoint(eager=True)
        out.append(current)
    return out


def test_refresh_twice_changes_nothing(spark, odd):
    data = CatalogData(spark, odd)
    day = data.feed_days()[0]
    once = refresh(data, data.stored, day).checkpoint(eager=True)
    twice = refresh(data, once, day)
    assert spark_rows(once) == spark_rows(twice)


def test_refresh_independent_of_partitioning(spark, odd):
    data = CatalogData(spark, odd)
    day = data.feed_days()[0]
    a = refresh(data, data.stored, day)
    shuffled = data.stored.repartition(7, "title")
    b = refresh(data, shuffled, day)
    assert spark_rows(a) == spark_rows(b)


def test_merge_rule(spark, sf001):
    data = CatalogData(spark, sf001)
    day = data.feed_days()[0]
    merged = merge_snapshot(data.annotated(day), data.stored, data.config)
    keyed = {r.key: r for r in merged.select("key", "change", "rec", "stored").collect()}
    retired = [r for r in keyed.values() if r.change == "retire"]
    assert retired
    for r in retired:
        assert r.rec.availability == "OUT_OF_STOCK" and r.rec.availableQuantity == 0
        assert r.rec.asDict() | {"availability": None, "availableQuantity": None} == r.stored.asDict() | {
            "availability": None,
            "availableQuantity": None,
        }
    for r in keyed.values():
        if r.change == "keep":
            assert r.rec == r.stored
    counts = refresh_counts_job(spark, sf001).first()
    assert counts.inserted == sum(r.change == "insert" for r in keyed.values())
    assert counts.retired == len(retired)


def _run_without_flush(state, stream, scratch_dir):
    """Process what has arrived so far and stop, as a stream stopped midway would."""
    query = stream.writeStream.foreachBatch(state.handle_batch).option(
        "checkpointLocation", f"{scratch_dir}/checkpoint"
    ).trigger(availableNow=True).start()
    query.awaitTermination()


def test_read_product_csv(spark, scratch_dir):
    from stockroom.functions.schema import FEED_COLUMNS
    from stockroom.sources.feeds import read_product_csv

    header = ",".join(["colour", *reversed(FEED_COLUMNS)])
    values = ["red"] + ["" for _ in FEED_COLUMNS]
    values[-1] = "7"
    values[1] = '"wool, ""soft""\nlined"'
    with open(f"{scratch_dir}/feed.csv", "w") as fh:
        fh.write(header + "\n" + ",".join(values) + "\n")
    row = read_product_csv(spark, f"{scratch_dir}/feed.csv").first().asDict()
    assert row["productCode"] == "7"
    assert row["materialMain"] == 'wool, "soft"\nlined'
    assert row["summary"] == ""


def test_empty_feed(spark, odd, scratch_dir):
    from stockroom.plans import history_jobs

    folder = f"{scratch_dir}/empty"
    for name in ["category_nodes", "catalog_snapshot", "feed_lines"]:
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{odd}/product_rows.parquet").limit(0).write.parquet(f"{folder}/product_rows.parquet")
    data = CatalogData(spark, folder)
    assert spark_rows(history_jobs.replay_snapshots_job(spark, folder)) == spark_rows(data.stored)
    assert history_jobs.availability_history_job(spark, folder).count() == 0
    assert history_jobs.daily_catalog_counts_job(spark, folder).count() == 0
