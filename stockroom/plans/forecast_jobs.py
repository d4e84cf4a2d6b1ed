"""Which products in stock will be out of stock in the next daily catalog."""

from __future__ import annotations

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.operators.merge import stored_passthrough
from stockroom.plans.context import CatalogData, as_date
from stockroom.plans.history_jobs import catalog_states
from stockroom.sources.workspace import stored

FORECAST_DAY = dt.date(2026, 3, 5)
#: Keeps the logarithm of a forecast that was sure and wrong finite.
LEAST_RISK = 1e-6

log = logging.getLogger(__name__)


class ForecastQuality(NamedTuple):
    """How a forecast did on a day whose outcome is known.

    ``ranking`` is the share of pairs of a product that went out and one that
    did not in which the first had the higher risk. ``gain`` is how much lower
    the mean log loss is than with the share of the day before for everyone.
    """

    ranking: float
    gain: float


def stock_history(states: DataFrame) -> DataFrame:
    """(version, key, id, features, out) of every product in stock in a catalog version.

    Features only look back. ``out`` is 1 if the next version has the product
    no longer in stock, and null in the newest version.
    """
    by_day = Window.partitionBy("key").orderBy("version")
    so_far, before = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(Window.unboundedPreceding, -1)
    in_stock = F.coalesce(F.col("rec.availability") == "IN_STOCK", F.lit(False)).cast("double")
    quantity = F.greatest(F.coalesce("rec.availableQuantity", F.lit(0)), F.lit(0)).cast("double")
    days = states.where("rec is not null").select("version", "key", F.col("rec.id").alias("id"), "has_new", in_stock.alias("in_stock"), quantity.alias("quantity"))
    days = days.withColumns({"earlier": F.lag("quantity").over(by_day), "was_in_stock": F.lag("in_stock").over(by_day)})
    sold = F.when((F.col("was_in_stock") == 1) & (F.col("quantity") <= F.col("earlier")), F.col("earlier") - F.col("quantity"))
    days = days.withColumn("sold", sold)
    quantity = F.col("quantity")
    features = [
        F.log1p(quantity),
        F.pow(F.log1p(quantity), 2),
        F.log1p(F.coalesce("earlier", quantity)),
        F.coalesce("was_in_stock", F.lit(1.0)),
        F.log1p(quantity / (1 + F.coalesce(F.avg("sold").over(so_far), F.lit(0.0)))),  # days that the stock may last
        F.log1p(F.max("quantity").over(so_far)),
        F.coalesce(F.avg(1 - F.col("in_stock")).over(before), F.lit(0.0)),
        F.coalesce(F.col("has_new").cast("double"), F.lit(0.0)),
    ]
    out = 1 - F.lead("in_stock").over(by_day)
    return days.select("version", "key", "id", F.array(*features).alias("features"), out.alias("out"), "in_stock").where("in_stock = 1")


def stock_out_risk(known: DataFrame, asked: DataFrame) -> DataFrame:
    """Add ``risk`` to the asked products, learned from known ones of one day (features, out)."""
    counts = known.agg(F.count("*").alias("all"), F.coalesce(F.sum("out"), F.lit(0.0)).alias("out")).first()
    if not 0 < counts["out"] < counts["all"]:  # nothing to tell products apart by
        return asked.withColumn("risk", F.lit((counts["out"] + 1) / (counts["all"] + 2)))
    model = LogisticRegression(labelCol="out").fit(known.select("out", array_to_vector("features").alias("features")))
    scored = model.transform(asked.withColumn("features", array_to_vector("features")))
    return scored.withColumn("risk", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")


def forecast_quality(judged: DataFrame, usual: float) -> ForecastQuality:
    """Compare risks with outcomes (columns risk, out); ``usual`` is the share that went out the day before."""

    def loss(risk: Column) -> Column:
        risk = F.least(F.greatest(risk, F.lit(LEAST_RISK)), F.lit(1 - LEAST_RISK))
        return F.avg(-F.log(F.when(F.col("out") == 1, risk).otherwise(1 - risk)))

    own, plain = judged.agg(loss(F.col("risk")), loss(F.lit(usual))).first()
    ranking = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="out", numBins=0).evaluate(judged)
    return ForecastQuality(ranking, 1 - own / plain if plain else 0.0)


def past_quality(history: DataFrame, version: int) -> ForecastQuality | None:
    """The quality of a forecast made in ``version`` from what was known then; None without an earlier day."""
    known, judged = history.where(F.col("version") == version - 1), history.where((F.col("version") == version) & F.col("out").isNotNull())
    usual = known.agg(F.avg("out")).first()[0]
    if usual is None or judged.isEmpty():
        return None
    return forecast_quality(stock_out_risk(known, judged), usual)


def stock_out_forecast_job(spark: SparkSession, data_dir: str, day: str | dt.date = FORECAST_DAY) -> DataFrame:
    """The risk of every product in stock on ``day`` to be out of stock in the next catalog.

    It is learned from the latest change of day that is known by then, as
    stock-outs grow more or less frequent over time. The quality of the same
    forecast made one day earlier is logged.
    """
    data = CatalogData(spark, data_dir)
    days = [d for d in data.feed_days() if d <= as_date(day)]
    history = stored(stock_history(catalog_states(data, data.stored, days)), "stock-history")
    newest = len(days)
    quality = past_quality(history, newest - 1)
    if quality:
        log.info("forecast of the day before: ranking %.3f, log loss %.1f %% lower", quality.ranking, 100 * quality.gain)
    risks = stock_out_risk(history.where(F.col("version") == newest - 1), history.where(F.col("version") == newest))
    # rows whose id is no integer are in no feed, so they never change
    unchanging = stored_passthrough(data.stored).where("rec.availability = 'IN_STOCK'").select("rec.id").distinct()
    return risks.select("id", "risk").unionByName(unchanging.withColumn("risk", F.lit(0.0)))
