"""Readers for the category feed, the product feed and the stored catalog.

Feeds are text: every column is read as a string, blanks stay '' and nothing
is trimmed or cased. The stored catalog is read under its fixed nested schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.schema import (
    ARRAY_FIELDS,
    CATALOG_DDL,
    CATALOG_FIELDS,
    CATEGORY_COLUMNS,
    FEED_COLUMNS,
)


class MissingColumnsError(ValueError):
    """A feed lacks columns the loader needs."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def scan_categories(df: DataFrame) -> DataFrame:
    """The category feed's three text columns; a null cell becomes ''."""
    require_columns(df, CATEGORY_COLUMNS, "category feed")
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CATEGORY_COLUMNS])


def read_category_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a category CSV by its header, every column as text."""
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .csv(path)
    )
    return scan_categories(raw)


def check_product_columns(df: DataFrame) -> DataFrame:
    """Fail when a product feed lacks any of the feed columns."""
    require_columns(df, FEED_COLUMNS, "product feed")
    return df


def read_product_csv(
    spark: SparkSession, path: str, multi_line: bool = True, permissive: bool = False
) -> DataFrame:
    """Read product CSV files by header; blanks are '' and extra columns are ignored.

    Ragged records fail the read unless ``permissive`` is set, in which case
    short records are padded with '' and long ones cut (for a report of such
    records, parse the raw lines with ``sources.delivery``). ``multi_line``
    allows quoted newlines; it makes each file one task, so callers with
    single-line files can turn it off.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE" if permissive else "FAILFAST")
        .option("inferSchema", False)
        .csv(path)
    )
    check_product_columns(raw)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in FEED_COLUMNS])


def _empty_array(dtype: str) -> Column:
    return F.array().cast(dtype)


def conform_stored(df: DataFrame) -> DataFrame:
    """Shape rows to the 32 stored fields in order; null arrays become []."""
    cols = []
    for name, dtype in CATALOG_FIELDS:
        if name in df.columns:
            c = F.col(name).cast(dtype)
        else:
            c = F.lit(None).cast(dtype)
        if name in ARRAY_FIELDS:
            c = F.coalesce(c, _empty_array(dtype))
        cols.append(c.alias(name))
    return df.select(*cols)


def required_check(df: DataFrame, what: str = "catalog") -> DataFrame:
    """Fail the job when a record has a null id or title or an image without uri.

    The check is evaluated inside the same stage as the projection: a bad
    record raises instead of appearing.
    """
    bad_image = F.exists(F.col("images"), lambda i: i["uri"].isNull())
    return df.withColumn(
        "id",
        F.when(F.col("id").isNull(), F.raise_error(F.lit(f"{what}: a record has a null id")))
        .when(F.col("title").isNull(), F.raise_error(F.lit(f"{what}: a record has a null title")))
        .when(bad_image, F.raise_error(F.lit(f"{what}: an image has a null uri")))
        .otherwise(F.col("id")),
    )


def scan_catalog(df: DataFrame) -> DataFrame:
    """Stored catalog rows under the fixed schema, with required fields checked."""
    return required_check(conform_stored(df))


def empty_catalog(spark: SparkSession) -> DataFrame:
    """The previous catalog of a first load."""
    return spark.createDataFrame([], CATALOG_DDL)
