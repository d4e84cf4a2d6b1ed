"""From raw documents to token ids, in five stages.

Toxic documents, near duplicates and documents with benchmark passages are
removed, live credentials are masked, and what is left is encoded. Each stage
works on the stored result of the one before, so a failed run can be taken up
from its last table and no stage repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.bpe import codec_functions, default_vocabulary
from stockroom.llm.decontamination import remove_contaminated
from stockroom.llm.near_duplicates import keep_one_of_each
from stockroom.llm.secrets import mask_live_secrets
from stockroom.llm.tables import stored, table
from stockroom.llm.toxicity import remove_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_toxic(docs, table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def without_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_live_secrets(docs, owner="source", repository="source")


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's doc_id, lang, source, token ids and their number."""
    encode, _ = codec_functions(spark, default_vocabulary())
    coded = docs.select("doc_id", "lang", "source", encode("text").alias("ids"))
    return coded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("secrets", without_live_secrets),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
