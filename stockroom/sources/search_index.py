"""A stored inverted index of product texts, ranked with BM25.

Three tables are written: ``postings`` (one row per word and product, dealt
and sorted by word, so that a search reads only the row groups of its words),
``words`` with the number of products of each word, and ``products`` with the
titles. A word that very many products have spreads over several files,
because rows are dealt by word and key. Searches read these tables only.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.folding import folded_words

#: How fast repeats of a word stop to count, and how much long texts are held back.
REPEATS, LENGTH_SHARE = 1.2, 0.75


@dataclass(frozen=True)
class SearchIndex:
    spark: SparkSession
    path: str

    @classmethod
    def build(cls, products: DataFrame, path: str) -> SearchIndex:
        """Index products (key, title, text) in the new folder ``path``; null texts are empty."""
        index = cls(products.sparkSession, path)
        words = folded_words(F.coalesce("text", F.lit("")))
        products.select("key", "title", words.alias("words")).write.parquet(f"{path}/texts")
        texts = index._table("texts")
        texts.select("key", "title", F.size("words").cast("bigint").alias("length")).write.parquet(f"{path}/products")
        each = texts.select("key", F.size("words").cast("bigint").alias("length"), F.explode("words").alias("word"))
        postings = each.groupBy("word", "key", "length").agg(F.count("*").alias("count"))
        postings.repartitionByRange("word", "key").sortWithinPartitions("word", "key").write.parquet(f"{path}/postings")
        counted = index._table("postings").groupBy("word").agg(F.count("*").alias("products"))
        counted.repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{path}/words")
        return index

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def search(self, texts: Iterable[str], best: int = 20) -> DataFrame:
        """The best products of each search text: search, rank, key, title, score.

        A product is found if it has any of the text's words. Case, order and
        repeats of the words do not matter.
        """
        asked = self.spark.createDataFrame([(text,) for text in dict.fromkeys(texts)], "search string")
        asked = asked.select("search", F.explode(F.array_distinct(folded_words(F.col("search")))).alias("word"))
        pairs = [tuple(row) for row in asked.collect()]  # a few words of a few searches
        if not pairs:
            return self.spark.createDataFrame([], "search string, rank int, key bigint, title string, score double")
        asked = F.broadcast(self.spark.createDataFrame(pairs, "search string, word string"))
        wanted = F.col("word").isin(sorted({word for _, word in pairs}))
        total, mean = self._table("products").agg(F.count("*"), F.avg("length")).first()
        n, count = F.col("products"), F.col("count")
        rarity = F.log(1 + (total - n + 0.5) / (n + 0.5))
        weight = F.lit(REPEATS + 1) * count / (count + REPEATS * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean))
        rarities = F.broadcast(self._table("words").where(wanted).select("word", rarity.alias("rarity")))
        found = self._table("postings").where(wanted).join(rarities, "word").join(asked, "word")
        scores = found.groupBy("search", "key").agg(F.sum(F.col("rarity") * weight).alias("score"))
        place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc(F.round("score", 6)), "key"))
        top = scores.withColumn("rank", place).where(F.col("rank") <= best)
        return self._table("products").join(F.broadcast(top), "key").select("search", "rank", "key", "title", "score")
