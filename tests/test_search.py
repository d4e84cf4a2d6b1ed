"""Search, similar titles, live stock and earlier prices against plain Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from stockroom.operators.set_similarity import meetings, similar_members
from stockroom.plans import feed_jobs, report_jobs, search_jobs, stream_jobs
from stockroom.plans.context import CatalogData
from stockroom.sources.search_index import SearchIndex
from stockroom.sources.workspace import run_folder
from stockroom.streaming.refresh_stream import stream_source
from stockroom.streaming.stock_stream import StockStream


def words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.casefold())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request) -> str:
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return {r.key: r.rec for r in CatalogData(spark, data_dir).stored_dedup.collect()}


def test_search_equals_a_scan_of_all_products(spark, data_dir, stored):
    texts = {}
    for key, rec in stored.items():
        values = [t for a in rec.attributes if a.value.searchable for t in a.value.text or []]
        texts[key] = Counter(words(" ".join(t for t in (rec.title, rec.description, *values) if t)))
    having = Counter(word for counts in texts.values() for word in counts)
    mean = sum(map(Counter.total, texts.values())) / len(texts)
    expected = {}
    for search in search_jobs.SEARCHES:
        scores = {}
        for key, counts in texts.items():
            for word in set(words(search)) & counts.keys():
                n, f = having[word], counts[word]
                rarity = math.log(1 + (len(texts) - n + 0.5) / (n + 0.5))
                scores[key] = scores.get(key, 0) + rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * counts.total() / mean))
        best = sorted(scores.items(), key=lambda s: (-round(s[1], 6), s[0]))[:20]
        expected |= {(search, i + 1): (key, stored[key].title, pytest.approx(score)) for i, (key, score) in enumerate(best)}
    found = {(r.search, r["rank"]): (r.key, r.title, r.score) for r in search_jobs.search_products_job(spark, data_dir).collect()}
    assert found == expected and found


def test_search_of_odd_texts(spark):
    rows = [(1, "Straße", "Straße 38"), (2, None, None), (3, "", "38 38 strasse!"), (4, "x", "é")]
    index = SearchIndex.build(spark.createDataFrame(rows, "key bigint, title string, text string"), run_folder(spark, "index"))
    found = index.search(["STRASSE", "STRASSE", "?!", "e", "É 38 38"]).collect()
    assert sorted((r.search, r["rank"], r.key) for r in found) == [("STRASSE", 1, 1), ("STRASSE", 2, 3), ("É 38 38", 1, 4), ("É 38 38", 2, 3), ("É 38 38", 3, 1)]
    assert index.search([]).count() == 0


def plain_pairs(members: dict[int, set[str]], threshold: float) -> set[tuple[int, int, float]]:
    pairs = ((a, b, members[a], members[b]) for a in members for b in members if a < b and members[a] and members[b])
    return {(a, b, len(x & y) / len(x | y)) for a, b, x, y in pairs if len(x & y) / len(x | y) >= threshold}


def test_similar_titles_equal_a_comparison_of_all_pairs(spark, data_dir, stored):
    found = [tuple(r) for r in search_jobs.similar_titles_job(spark, data_dir).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_pairs({key: set(words(rec.title)) for key, rec in stored.items()}, 0.7)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.7, 1.0])
def test_similar_sets_of_all_sizes(spark, threshold):
    draw = random.Random(4)
    rows = [(i, draw.choices("abcdefghijklmnop"[: draw.randint(1, 16)], k=draw.randint(0, 14))) for i in range(160)]
    found = similar_members(spark.createDataFrame(rows, "key bigint, words array<string>"), threshold)
    assert Counter(map(tuple, found.collect())) == Counter(plain_pairs({i: set(w) for i, w in rows}, threshold))


def test_titles_of_few_different_words_are_not_all_compared(spark):
    titles = [[f"{place}{word}" for place, word in enumerate(words)] for words in itertools.product("abcd", repeat=6)]
    sets = spark.createDataFrame(list(enumerate(titles)), "id bigint, words array<string>")
    similar = len(titles) * 6 * 3 // 2  # those that differ in one word of six
    assert similar_members(sets.withColumnRenamed("id", "key"), 0.7).count() == similar
    assert meetings(sets, 0.7).count() <= 2 * similar


def test_similar_long_titles(spark):
    draw = random.Random(5)
    long = [[f"w{n}" for n in draw.sample(range(60), draw.randint(9, 50))] for _ in range(40)]
    near = [words[draw.randint(0, 4) :] + draw.sample(["x", "y", "z"], draw.randint(0, 3)) for words in long for _ in range(4)]
    rows = dict(enumerate(long + near))
    found = similar_members(spark.createDataFrame(list(rows.items()), "key bigint, words array<string>"), 0.7)
    assert Counter(map(tuple, found.collect())) == Counter(plain_pairs({i: set(w) for i, w in rows.items()}, 0.7))


def plain_stock(rows: list, silent_after: dt.timedelta) -> dict[int, tuple]:
    usable = defaultdict(list)
    for r in rows:
        if r.key is not None and r.availableQuantity is not None:
            usable[r.key].append(r)
    latest = max(r.received_at for r in rows)
    stock = {}
    for key, own in usable.items():
        now = max(own, key=lambda r: (r.feed_day, r.received_at, -r.availableQuantity))
        last = max(r.received_at for r in own)
        stock[key] = (now.feed_day, now.availableQuantity, now.availability, last, last < latest - silent_after)
    return stock


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    return CatalogData(spark, data_dir).rows.where("received_at is not null")


def test_live_stock_equals_a_walk_over_all_rows(spark, data_dir, feed):
    fields = feed_jobs.availability_fields()
    rows = feed.select("feed_day", "received_at", feed_jobs.merge_key(F.col("productCode")).alias("key"), *(c.alias(n) for n, c in fields.items())).collect()
    found = {r.key: tuple(r)[1:] for r in stream_jobs.live_stock_state_job(spark, data_dir).collect()}
    assert found == plain_stock(rows, dt.timedelta(hours=48)) and any(r[-1] for r in found.values())


def test_stock_stream_tells_who_falls_silent_and_goes_on_after_a_stop(spark, scratch_dir):
    start = dt.datetime(2026, 3, 1)

    def deliver(*rows: tuple[str, int, str]) -> None:
        made = [(code, start.date(), start + dt.timedelta(hours=hour), stock) for code, hour, stock in rows]
        spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")

    schema = "productCode string, feed_day date, received_at timestamp, inventory string"
    told = []
    deliver(("1", 0, "5"), ("2", 0, "4"), ("2", 0, "4"))
    for rows in ([("1", 40, "3"), ("x", 49, "1")], [("1", 41, "NA"), ("02", 90, "0")], [("1", 95, "9"), ("1", 1, "7")]):
        stream = StockStream(stream_source(spark, f"{scratch_dir}/feed", spark.createDataFrame([], schema).schema), f"{scratch_dir}/work")
        deliver(*rows)
        for query in stream.start(availableNow=True):  # each time from the last checkpoint
            query.awaitTermination()
        told.append(sorted((r.key, (r.last_received - start) // dt.timedelta(hours=1)) for r in stream.notices().collect()))
    assert told == [[(2, 0)], [(1, 40), (2, 0)], [(1, 40), (2, 0)]]
    assert sorted((r.key, r.quantity, r.silent) for r in stream.stock().collect()) == [(1, 9, False), (2, 0, False)]


def test_prior_lowest_prices_equal_a_walk_over_all_days(spark, data_dir):
    data = CatalogData(spark, data_dir)
    days = data.feed_days()
    prices, discounts = defaultdict(dict), defaultdict(dict)
    for r in data.records().select("feed_day", "key", "priceInfo.price").collect():
        prices[r.key][r.feed_day] = r.price
    for r in report_jobs.discount_report_job(spark, data_dir).collect():
        discounts[r.key][r.feed_day] = r.price
    for span in (30, 2):
        expected = set()
        for key, own in discounts.items():
            for day, price in own.items():
                at = days.index(day)
                while at and days[at - 1] in own:
                    at -= 1
                earlier = [p for d, p in prices[key].items() if 0 < (days[at] - d).days <= span and p and p > 0]
                lowest = min(earlier, default=None)
                expected.add((day, key, price, days[at], lowest, None if lowest is None else price < lowest))
        found = [tuple(r) for r in report_jobs.prior_lowest_prices_job(spark, data_dir, span).collect()]
        assert len(found) == len(expected) and set(found) == expected
