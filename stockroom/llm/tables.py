"""Reading a data folder's tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.sources.workspace import stored

__all__ = ["sample_texts", "stored", "table"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sample_texts(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Up to ``count`` different texts for each value of the keys, chosen by hash; copies count once.

    Only hashes are ranked, so the other texts are not shuffled.
    """
    hashed = rows.where("text is not null").select(*keys, "text", F.xxhash64("text", F.lit(3)).alias("hash"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
    chosen = hashed.select(*keys, "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")
    texts = hashed.join(F.broadcast(chosen), [*keys, "hash"]).groupBy(*keys, "hash").agg(F.min("text").alias("text"))
    return texts.orderBy(*keys, "hash").select(*keys, "text")
