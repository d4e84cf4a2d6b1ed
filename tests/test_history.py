"""History reports against a brute-force walk over six sequential refreshes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockroom.operators.merge import DAYS_ABREAST, daily_choices, dedupe_stored, keyed_choices, merged_catalog, stored_passthrough
from stockroom.plans import history_jobs
from stockroom.plans.context import CatalogData
from stockroom.plans.refresh_jobs import merge_snapshot
from stockroom.plans.report_jobs import approx_distinct_products_job, approx_price_quantiles_job
from stockroom.sources.workspace import stored
from tests.helpers import normalize


@pytest.fixture(scope="module")
def versions(spark, odd):
    """[(day, {id: record dict})] for C0..C6, plus the keys seen and accepted per day."""
    data = CatalogData(spark, odd)
    days = data.feed_days()
    c0 = dedupe_stored(data.stored).select("rec.*")
    out = [(days[0] - dt.timedelta(days=1), {r.id: r.asDict() for r in c0.collect()})]
    current = data.stored
    seen, accepted = {}, {}
    for day in days:
        annotated = data.annotated(day)
        merged = merge_snapshot(annotated, current, data.config)
        current = merged_catalog(merged, stored_passthrough(current)).checkpoint(eager=True)
        out.append((day, {r.id: r.asDict() for r in current.collect()}))
        rows = annotated.select("key", "bad_id", "bad_category", "bad_inventory", "bad_price").collect()
        seen[day] = {str(r.key) for r in rows if r.key is not None}
        accepted[day] = {
            str(r.key) for r in rows
            if r.key is not None and not (r.bad_id or r.bad_category or r.bad_inventory or r.bad_price)
        }
    return out, seen, accepted


def price(r):
    p = r["priceInfo"]
    return (p.price, p.originalPrice) if p is not None else (None, None)


def rows(df):
    return Counter(tuple(normalize(v) for v in r) for r in df.collect())


def test_availability_history(spark, odd, versions):
    vs, _, _ = versions
    expected = Counter(
        (day.isoformat(), i, r["availability"], r["availableQuantity"]) for day, recs in vs[1:] for i, r in recs.items()
    )
    assert rows(history_jobs.availability_history_job(spark, odd)) == expected


def test_daily_catalog_counts(spark, odd, versions):
    vs, seen, accepted = versions
    expected = Counter()
    for (_, prev), (day, cur) in zip(vs, vs[1:]):
        expected[
            (
                day.isoformat(),
                len(cur),
                sum(r["availability"] == "IN_STOCK" for r in cur.values()),
                len(set(cur) - set(prev)),
                len(accepted[day] & set(prev)),
                len(set(prev) - seen[day]),
                len((seen[day] - accepted[day]) & set(prev)),
            )
        ] += 1
    assert rows(history_jobs.daily_catalog_counts_job(spark, odd)) == expected


def test_price_history_and_stock_outs(spark, odd, versions):
    vs, seen, _ = versions
    prices, outs = Counter(), Counter()
    for (_, prev), (day, cur) in zip(vs, vs[1:]):
        for i, r in cur.items():
            if i not in prev:
                continue
            a, b = price(prev[i]), price(r)
            if a != b:
                prices[(day.isoformat(), i, a[0], b[0], a[1], b[1])] += 1
            if prev[i]["availability"] == "IN_STOCK" and r["availability"] != "IN_STOCK":
                outs[(day.isoformat(), i, "retired" if i not in seen[day] else "no_stock")] += 1
    assert rows(history_jobs.price_history_job(spark, odd)) == Counter({normalize(k): v for k, v in prices.items()})
    assert rows(history_jobs.stock_outs_job(spark, odd)) == outs


def test_catalog_versions(spark, odd, versions):
    vs, _, _ = versions
    expected = Counter()
    ids = {i for _, recs in vs for i in recs}
    for i in ids:
        intervals = []
        for day, recs in vs:
            if i not in recs:
                continue
            r = recs[i]
            value = (r["availability"], r["availableQuantity"], *price(r))
            if intervals and intervals[-1][1] == value:
                continue
            if intervals:
                intervals[-1][2] = day
            intervals.append([day, value, None])
        for start, value, end in intervals:
            expected[normalize((i, start, end, *value))] += 1
    assert rows(history_jobs.catalog_versions_job(spark, odd)) == expected


def test_approximate_distinct_within_five_percent(spark, sf001):
    data = CatalogData(spark, sf001)
    exact = {
        r.feed_day: r.n
        for r in data.annotated().where(F.col("key").isNotNull()).groupBy("feed_day")
        .agg(F.count_distinct("key").alias("n")).collect()
    }
    for r in approx_distinct_products_job(spark, sf001).collect():
        assert abs(r.estimate - exact[r.feed_day]) <= 0.05 * exact[r.feed_day]


def test_approximate_quantiles_within_one_percent_of_rank(spark, sf001):
    data = CatalogData(spark, sf001)
    from stockroom.functions.rules import department

    records = data.records().where(F.col("priceInfo.price").isNotNull())
    groups = {}
    for r in records.select("feed_day", department(F.col("categories")).alias("d"), F.col("priceInfo.price").alias("p")).collect():
        groups.setdefault((r.feed_day, r.d), []).append(r.p)
    for r in approx_price_quantiles_job(spark, sf001).collect():
        prices = sorted(groups[(r.feed_day, r.department)])
        n = len(prices)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [k + 1 for k, p in enumerate(prices) if p == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


@pytest.fixture(scope="module")
def many_days(spark, sf001):
    """Annotated feed rows of twelve days: six, and the same again a week later with other products missing."""
    annotated = CatalogData(spark, sf001).annotated()
    later = annotated.where("key % 3 > 0").withColumn("feed_day", F.date_add("feed_day", 7))
    return stored(annotated.unionByName(later), "annotated")


def test_choices_of_many_days_equal_those_of_each_day(spark, many_days):
    days = [r[0] for r in many_days.select("feed_day").distinct().orderBy("feed_day").collect()]
    assert len(days) > DAYS_ABREAST
    expected = keyed_choices(many_days, ["feed_day"]).drop("rows")
    for some in (days, days[3:8], days[:1]):
        found, of_days = daily_choices(many_days, some), expected.where(F.col("feed_day").isin(some))
        assert found.count() == of_days.count() > 0
        assert found.exceptAll(of_days).isEmpty()


def test_replay_shuffles_feed_rows_and_stored_records_once(spark, sf001, many_days):
    days = [r[0] for r in many_days.select("feed_day").distinct().orderBy("feed_day").limit(6).collect()]
    states = history_jobs.annotated_states(many_days, CatalogData(spark, sf001).stored, days)
    plan = states._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(key") == plan.count("Exchange ") == 2
