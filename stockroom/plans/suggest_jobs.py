"""Suggest breadcrumbs for products whose categories cannot be resolved.

Suggestions are learned from the feed rows that do resolve, in order of how
specific the evidence is:

1. ``same_product``: the first breadcrumb of the same product key's accepted
   record on the nearest other feed day (the later day on a tie);
2. ``silhouette+upper`` / ``silhouette``: the likeliest first breadcrumb of
   accepted records with the same attribute values (trimmed, lower case);
3. ``most_common``: the most frequent first breadcrumb of all accepted
   records.

A group's shares are smoothed towards those of the broader group, as if it had
``PRIOR_RECORDS`` more records that are spread like the broader group's. So a
few records weigh a little, many records decide, and nothing changes abruptly
with a group's size.

All evidence tables have one row per key, day or attribute group and
breadcrumb, so the suggestion is a handful of equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.rules import cell
from stockroom.plans.context import CatalogData

PRIOR_RECORDS = 5


def _norm(name: str) -> Column:
    return F.lower(F.trim(cell(name)))


def record_evidence(chosen: DataFrame) -> DataFrame:
    """(feed_day, key, sil, upper, path) of every chosen accepted record with breadcrumbs."""
    return chosen.where(F.size("categories") > 0).select(
        "feed_day",
        "key",
        _norm("sap_silhouette").alias("sil"),
        _norm("sap_upper").alias("upper"),
        F.get(F.col("categories"), 0).alias("path"),
    )


def _shares(evidence: DataFrame, keys: list[str], broader: DataFrame) -> DataFrame:
    """(keys..., path, share): how likely each group of the keys has a breadcrumb.

    ``broader`` has the shares of the groups of all keys but the last. A
    breadcrumb that a group lacks can only win as the broader group's best
    one, so that one is added to every group.
    """
    counts = evidence.groupBy(*keys, "path").agg(F.count(F.lit(1)).alias("n"))
    groups = counts.groupBy(*keys).agg(F.sum("n").alias("records"))
    tops = _top(broader, keys[:-1])
    lacking = (groups.join(tops, keys[:-1]) if keys[:-1] else groups.crossJoin(F.broadcast(tops))).select(*keys, "path", F.lit(0).cast("bigint").alias("n"))
    counts = counts.unionByName(lacking).groupBy(*keys, "path").agg(F.sum("n").alias("n"))
    prior = broader.withColumnRenamed("share", "prior")
    share = (F.col("n") + PRIOR_RECORDS * F.col("prior")) / (F.col("records") + PRIOR_RECORDS)
    return counts.join(groups, keys).join(prior, [*keys[:-1], "path"]).select(*keys, "path", share.alias("share"))


def _top(shares: DataFrame, keys: list[str]) -> DataFrame:
    """The likeliest breadcrumb of each group, the first by name on a tie."""
    best = F.min(F.struct((-F.col("share")).alias("turned"), "path")).alias("best")
    return shares.groupBy(*keys).agg(best).where("best is not null").select(*keys, "best.path", (-F.col("best.turned")).alias("share"))


def suggest(targets: DataFrame, evidence: DataFrame) -> DataFrame:
    """``targets`` (feed_day, key, sil, upper, ...) with suggested_path, basis and support."""
    records = evidence.count()
    overall = evidence.groupBy("path").agg((F.count(F.lit(1)) / F.lit(records)).alias("share"))
    common = _top(overall, []).first()
    common_path, common_share = common or (None, None)

    same = targets.select("feed_day", "key").where(F.col("key").isNotNull()).distinct().alias("t").join(
        evidence.select(F.col("key"), F.col("feed_day").alias("ev_day"), "path"), "key"
    )
    same = same.where(F.col("ev_day") != F.col("feed_day"))
    nearest = same.groupBy("feed_day", "key").agg(
        F.min(
            F.struct(
                F.abs(F.datediff("ev_day", "feed_day")).alias("gap"),
                (-F.unix_date("ev_day")).alias("later"),
                F.col("path"),
            )
        ).alias("n")
    ).select("feed_day", "key", F.col("n.path").alias("same_path"))

    by_silhouette = _shares(evidence, ["sil"], overall)
    by_pair = _shares(evidence, ["sil", "upper"], by_silhouette)
    pairs = _top(by_pair, ["sil", "upper"]).select("sil", "upper", F.struct("path", "share").alias("pair"))
    silhouettes = _top(by_silhouette, ["sil"]).select("sil", F.struct("path", "share").alias("single"))
    j = targets.join(nearest, ["feed_day", "key"], "left").join(pairs, ["sil", "upper"], "left").join(silhouettes, "sil", "left")

    def result(path: Column, basis: str, share: Column) -> Column:
        return F.struct(path.alias("suggested_path"), F.lit(basis).alias("basis"), share.cast("double").alias("support"))

    chosen = (
        F.when(F.col("same_path").isNotNull(), result(F.col("same_path"), "same_product", F.lit(None)))
        .when(F.col("pair").isNotNull(), result(F.col("pair.path"), "silhouette+upper", F.col("pair.share")))
        .when(F.col("single").isNotNull(), result(F.col("single.path"), "silhouette", F.col("single.share")))
    )
    if common_path is not None:
        chosen = chosen.otherwise(result(F.lit(common_path), "most_common", F.lit(common_share)))
    return j.select(*targets.columns, chosen.alias("chosen")).select(*targets.columns, "chosen.*")


def suggest_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One suggestion per feed row rejected for an unresolvable category."""
    data = CatalogData(spark, data_dir)
    chosen = data.choices().where(F.col("chosen").isNotNull()).select("feed_day", "key", "chosen.*")
    evidence = record_evidence(chosen)
    rejected = data.annotated().where(F.col("bad_category")).select(
        "feed_day",
        "key",
        "productCode",
        "source_file",
        F.when(cell("category") == "", cell("categoryGallery")).otherwise(cell("category")).alias("category"),
        _norm("sap_silhouette").alias("sil"),
        _norm("sap_upper").alias("upper"),
    )
    out = suggest(rejected, evidence)
    return out.select("feed_day", "productCode", "source_file", "category", "suggested_path", "basis", "support")
