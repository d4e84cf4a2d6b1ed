"""Text search over the stored catalog, and products with nearly the same title."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.folding import folded_words
from stockroom.operators.set_similarity import similar_members
from stockroom.plans.context import CatalogData
from stockroom.sources.search_index import SearchIndex
from stockroom.sources.workspace import run_folder

SEARCHES = ("soft leather ankle boot", "Navy SUEDE loafer navy", "BOTTINES à lacets", "ботинки")


def catalog_texts(stored: DataFrame) -> DataFrame:
    """(key, title, text) of stored records (key, rec): title, description and searchable attribute texts."""
    rec = F.col("rec")
    searchable = F.filter(rec["attributes"], lambda a: a["value"]["searchable"])
    values = F.flatten(F.transform(searchable, lambda a: F.coalesce(a["value"]["text"], F.array().cast("array<string>"))))
    return stored.select("key", rec["title"].alias("title"), F.concat_ws(" ", rec["title"], rec["description"], values).alias("text"))


def search_products_job(spark: SparkSession, data_dir: str, searches: Iterable[str] = SEARCHES, best: int = 20) -> DataFrame:
    """Index the stored catalog, then rank its products for each search text."""
    index = SearchIndex.build(catalog_texts(CatalogData(spark, data_dir).stored_dedup), run_folder(spark, "search-index"))
    return index.search(searches, best).select("search", "rank", "key", "title", "score")


def similar_titles_job(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of different stored products whose titles have most of their words in common."""
    stored = CatalogData(spark, data_dir).stored_dedup
    return similar_members(stored.select("key", folded_words(F.col("rec.title")).alias("words")), threshold)
