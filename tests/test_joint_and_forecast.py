"""The union of both shops' catalogs, and the forecast of stock-outs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockroom.functions.schema import CATALOG_COLUMNS
from stockroom.plans import forecast_jobs, history_jobs, joint_jobs
from stockroom.plans.context import CatalogData
from stockroom.sources.feeds import conform_stored


def catalog(spark, rows: list[tuple]):
    return conform_stored(spark.createDataFrame(rows, "id string, title string, availability string"))


def test_joint_catalog_prefers_what_is_in_stock(spark):
    shop = [("1", "s", "IN_STOCK"), ("2", "s", None), ("3", "s", "OUT_OF_STOCK"), ("4", "s", "IN_STOCK"), ("x", "s", None), ("x", "s", None)]
    outlet = [("001", "o", "IN_STOCK"), ("02", "o", "IN_STOCK"), ("3", "o", None), ("5", "o", None), ("x", "o", "IN_STOCK")]
    joint = joint_jobs.join_catalogs(catalog(spark, shop), catalog(spark, outlet))
    assert joint.columns == CATALOG_COLUMNS
    found = Counter((r.id, r.title) for r in joint.collect())
    assert found == Counter([("1", "s"), ("02", "o"), ("3", "s"), ("4", "s"), ("5", "o"), ("x", "s"), ("x", "s"), ("x", "o")])
    nothing = catalog(spark, shop).where("false")
    assert joint_jobs.join_catalogs(nothing, nothing).count() == 0


@pytest.fixture(scope="module")
def stock_outs(spark, sf001):
    return {(r.feed_day, r.id) for r in history_jobs.stock_outs_job(spark, sf001).collect()}


def test_forecast_tells_products_apart_that_go_out(spark, sf001, stock_outs):
    risks = {r.id: r.risk for r in forecast_jobs.stock_out_forecast_job(spark, sf001).collect()}
    assert all(0 <= risk <= 1 for risk in risks.values())
    out = {i for day, i in stock_outs if day == dt.date(2026, 3, 6)}
    assert out and out <= risks.keys()
    pairs = [(risks[a] > risks[b]) + (risks[a] == risks[b]) / 2 for a in out for b in risks.keys() - out]
    assert sum(pairs) / len(pairs) > 0.63
    judged = spark.createDataFrame([(risk, float(i in out)) for i, risk in risks.items()], "risk double, out double")
    went_out = len([1 for day, _ in stock_outs if day == dt.date(2026, 3, 5)]) / len(risks)
    quality = forecast_jobs.forecast_quality(judged, went_out)
    assert quality.ranking == pytest.approx(sum(pairs) / len(pairs)) and quality.gain > 0.02


def test_forecast_of_few_days(spark, sf001):
    states = history_jobs.catalog_states(CatalogData(spark, sf001), CatalogData(spark, sf001).stored, [dt.date(2026, 3, 1)])
    history = forecast_jobs.stock_history(states)
    assert forecast_jobs.past_quality(history, 0) is None
    constant = forecast_jobs.stock_out_risk(history.where("false"), history.where("version = 1"))
    assert constant.select("risk").distinct().collect() == [(0.5,)]
    assert history.where(F.col("version") == 1).where("out is not null").isEmpty()
