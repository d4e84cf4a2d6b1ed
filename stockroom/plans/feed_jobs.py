"""Jobs over single feed rows: field rules, full mapping and loading problems.

All of these are narrow: one projection per row, no shuffle, except where
breadcrumbs are needed (one join against the resolved category cells).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.rules import (
    attribute_list,
    category_cell,
    category_code_list,
    cell,
    image_list,
    is_bad_decimal,
    merge_key,
    non_blank_list,
    price_info,
    size_parts,
)
from stockroom.operators.mapping import (
    accepted,
    availability_fields,
    catalog_columns,
    identity_fields,
    reasons,
    record_columns,
)
from stockroom.plans.context import CatalogData
from stockroom.sources.feeds import required_check

ROW = ["feed_day", "productCode"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return CatalogData(spark, data_dir).rows


def merge_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer merge key of every feed row."""
    return _rows(spark, data_dir).select(*ROW, merge_key(F.col("productCode")).alias("key"))


def product_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity and plain text fields of every feed row."""
    f = identity_fields()
    return _rows(spark, data_dir).select(
        *ROW, *[f[n].alias(n) for n in ["id", "type", "primaryProductId", "title", "description", "uri"]]
    )


def price_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price record of every feed row, flagging price text that is not a number."""
    bad = is_bad_decimal(cell("salePrice")) | is_bad_decimal(cell("listPrice"))
    return _rows(spark, data_dir).select(
        *ROW, price_info(F.col("salePrice"), F.col("listPrice")).alias("priceInfo"), bad.alias("bad_price")
    )


def availability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock status and quantity of every feed row, flagging unusable inventory."""
    f = availability_fields()
    return _rows(spark, data_dir).select(
        *ROW,
        f["availability"].alias("availability"),
        f["availableQuantity"].alias("availableQuantity"),
        f["availableQuantity"].isNull().alias("bad_inventory"),
    )


def images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single square image of every feed row."""
    return _rows(spark, data_dir).select(*ROW, image_list(F.col("main_sq_gy_800X800")).alias("images"))


def attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered attribute entries of every feed row."""
    data = CatalogData(spark, data_dir)
    return data.rows.select(*ROW, attribute_list(data.config).alias("attributes"))


def tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CatalogData(spark, data_dir)
    return data.rows.select(*ROW, non_blank_list(list(data.config.tags)).alias("tags"))


def materials_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CatalogData(spark, data_dir)
    return data.rows.select(*ROW, non_blank_list(list(data.config.materials)).alias("materials"))


def sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size labels of every feed row and whether its sizes cell is malformed."""
    labels, malformed = size_parts(F.col("sizes"))
    return _rows(spark, data_dir).select(*ROW, labels.alias("sizes"), malformed.alias("malformed"))


def category_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes each feed row asks for, with the gallery fallback."""
    codes = category_code_list(category_cell(F.col("category"), F.col("categoryGallery")))
    return _rows(spark, data_dir).select(*ROW, codes.alias("codes"))


def product_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One breadcrumb per listed code, or null when any code cannot be resolved."""
    return CatalogData(spark, data_dir).annotated().select(*ROW, "categories")


def map_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row as one nested product record; problem fields left null."""
    data = CatalogData(spark, data_dir)
    return data.annotated().select(*ROW, *record_columns(data.config))


def conform_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted feed row shaped into the 32-field stored record."""
    data = CatalogData(spark, data_dir)
    shaped = data.annotated().where(accepted()).select("feed_day", *catalog_columns(data.config))
    return required_check(shaped, "feed record")


def rejected_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed row and reason it cannot be loaded."""
    annotated = CatalogData(spark, data_dir).annotated()
    return annotated.select("feed_day", "productCode", "source_file", F.explode(reasons()).alias("reason"))


def malformed_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose sizes cell cannot be parsed, with the cell as delivered."""
    _, malformed = size_parts(F.col("sizes"))
    return _rows(spark, data_dir).where(malformed).select(*ROW, "sizes")


def scan_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CatalogData(spark, data_dir).nodes


def scan_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CatalogData(spark, data_dir).stored


# DuckDB statements stating the same results over the raw tables, used to
# check the jobs above. Integer and decimal text is matched by pattern before
# casting, since DuckDB rounds '7.6' to 8 when casting to an integer.
KEY_SQL = (
    "CASE WHEN regexp_full_match(trim(coalesce({c}, ''), ' '), '[+-]?[0-9]+') "
    "THEN try_cast(trim(coalesce({c}, ''), ' ') AS BIGINT) END"
)
BAD_DECIMAL_SQL = "(coalesce({c}, '') <> '' AND NOT regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))"

MERGE_KEY_SQL = f"""
SELECT feed_day, productCode, {KEY_SQL.format(c="productCode")} AS key FROM product_rows
"""

MALFORMED_SIZES_SQL = """
SELECT feed_day, productCode, sizes FROM product_rows
WHERE coalesce(sizes, '') <> '' AND NOT contains(sizes, 'One Size')
  AND len(list_filter(string_split(sizes, ','), lambda p: NOT contains(p, ':'))) > 0
"""


def rejected_rows_sql(paths_sql: str) -> str:
    """DuckDB statement of rejected_products over the raw tables."""
    key = KEY_SQL.format(c="productCode")
    qty = KEY_SQL.format(c="inventory")
    bad_price = BAD_DECIMAL_SQL.format(c="salePrice") + " OR " + BAD_DECIMAL_SQL.format(c="listPrice")
    return f"""
WITH paths AS (SELECT * FROM ({paths_sql})),
r AS (
  SELECT *, row_number() OVER () AS rid,
         CASE WHEN coalesce(category, '') = '' THEN coalesce(categoryGallery, '') ELSE category END AS cell
  FROM product_rows),
codes AS (SELECT rid, unnest(string_split(cell, ',')) AS code FROM r),
bad_cat AS (
  SELECT DISTINCT rid FROM codes c LEFT JOIN paths p ON p.code = c.code
  WHERE p.path IS NULL OR c.code = '' OR contains(c.code, ' ')),
flags AS (
  SELECT r.feed_day, r.productCode, r.source_file,
         ({key}) IS NULL AS bad_id,
         b.rid IS NOT NULL AS bad_category,
         ({qty}) IS NULL AS bad_inventory,
         ({bad_price}) AS bad_price
  FROM r LEFT JOIN bad_cat b ON b.rid = r.rid)
SELECT feed_day, productCode, source_file, 'bad_id' AS reason FROM flags WHERE bad_id
UNION ALL SELECT feed_day, productCode, source_file, 'bad_category' FROM flags WHERE bad_category
UNION ALL SELECT feed_day, productCode, source_file, 'bad_inventory' FROM flags WHERE bad_inventory
UNION ALL SELECT feed_day, productCode, source_file, 'bad_price' FROM flags WHERE bad_price
"""

# Field rules in DuckDB, over a row of product_rows.
def _c(name: str) -> str:
    return f"coalesce({name}, '')"


QTY_SQL = KEY_SQL.format(c="inventory")
DECIMAL_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast({c} AS DOUBLE) END"
PRICE_INFO_SQL = (
    "{'currencyCode': 'USD', 'price': " + DECIMAL_SQL.format(c=_c("salePrice"))
    + ", 'originalPrice': " + DECIMAL_SQL.format(c=_c("listPrice"))
    + ", 'cost': NULL::DOUBLE, 'priceEffectiveTime': NULL::VARCHAR, 'priceExpireTime': NULL::VARCHAR}"
)
AVAILABILITY_SQL = f"CASE WHEN ({QTY_SQL}) > 0 THEN 'IN_STOCK' WHEN ({QTY_SQL}) <= 0 THEN 'OUT_OF_STOCK' END"
IMAGES_SQL = "[{'uri': " + _c("main_sq_gy_800X800") + ", 'height': 800::BIGINT, 'width': 800::BIGINT}]"
_ATTRIBUTE_FLAGS = [
    ("sap_silhouette", "false", "true"),
    ("sap_upper", "true", "true"),
    ("sap_heelType", "false", "false"),
    ("sap_toeShape", "false", "false"),
    ("silhouette", "false", "false"),
    ("materialUpper", "false", "false"),
    ("materialMain", "false", "false"),
]
ATTRIBUTES_SQL = (
    "list_filter(["
    + ", ".join(
        f"{{'key': '{k}', 'value': {{'text': [{_c(k)}], 'numbers': []::DOUBLE[], "
        f"'searchable': {s}, 'indexable': {i}}}}}"
        for k, s, i in _ATTRIBUTE_FLAGS
    )
    + "], lambda a: a.value.text[1] <> '')"
)
TAGS_SQL = f"CASE WHEN {_c('prod_categ')} <> '' THEN [{_c('prod_categ')}] ELSE []::VARCHAR[] END"
MATERIALS_SQL = f"CASE WHEN {_c('materialMain')} <> '' THEN [{_c('materialMain')}] ELSE []::VARCHAR[] END"
SIZE_MALFORMED_SQL = (
    f"({_c('sizes')} <> '' AND NOT contains({_c('sizes')}, 'One Size') "
    f"AND len(list_filter(string_split({_c('sizes')}, ','), lambda p: NOT contains(p, ':'))) > 0)"
)
SIZES_SQL = (
    f"CASE WHEN {_c('sizes')} = '' OR contains({_c('sizes')}, 'One Size') OR {SIZE_MALFORMED_SQL} "
    f"THEN []::VARCHAR[] ELSE list_transform(string_split({_c('sizes')}, ','), lambda p: string_split(p, ':')[2]) END"
)
CELL_SQL = f"CASE WHEN {_c('category')} = '' THEN {_c('categoryGallery')} ELSE category END"
ID_SQL = f"CAST({KEY_SQL.format(c='productCode')} AS VARCHAR)"

PRODUCT_IDENTITY_SQL = f"""
SELECT feed_day, productCode, {ID_SQL} AS id, 'PRIMARY' AS type, {ID_SQL} AS primaryProductId,
       {_c('summary')} AS title, {_c('description')} AS description, {_c('product_global_url')} AS uri
FROM product_rows
"""
PRICE_INFO_ROWS_SQL = f"""
SELECT feed_day, productCode, {PRICE_INFO_SQL} AS priceInfo,
       {BAD_DECIMAL_SQL.format(c="salePrice")} OR {BAD_DECIMAL_SQL.format(c="listPrice")} AS bad_price
FROM product_rows
"""
AVAILABILITY_ROWS_SQL = f"""
SELECT feed_day, productCode, {AVAILABILITY_SQL} AS availability, {QTY_SQL} AS availableQuantity,
       ({QTY_SQL}) IS NULL AS bad_inventory
FROM product_rows
"""
IMAGES_ROWS_SQL = f"SELECT feed_day, productCode, {IMAGES_SQL} AS images FROM product_rows"
ATTRIBUTES_ROWS_SQL = f"SELECT feed_day, productCode, {ATTRIBUTES_SQL} AS attributes FROM product_rows"
TAGS_ROWS_SQL = f"SELECT feed_day, productCode, {TAGS_SQL} AS tags FROM product_rows"
MATERIALS_ROWS_SQL = f"SELECT feed_day, productCode, {MATERIALS_SQL} AS materials FROM product_rows"
SIZES_ROWS_SQL = f"SELECT feed_day, productCode, {SIZES_SQL} AS sizes, {SIZE_MALFORMED_SQL} AS malformed FROM product_rows"
CATEGORY_CODES_SQL = f"SELECT feed_day, productCode, string_split({CELL_SQL}, ',') AS codes FROM product_rows"


def categorized_rows_sql(paths_sql: str) -> str:
    """product_rows with a row id, its key and its breadcrumbs (null when unresolvable)."""
    return f"""
WITH paths AS (SELECT * FROM ({paths_sql})),
r AS (SELECT *, row_number() OVER () AS rid, {CELL_SQL} AS cell FROM product_rows),
codes AS (SELECT rid, unnest(string_split(cell, ',')) AS code,
                 generate_subscripts(string_split(cell, ','), 1) AS pos FROM r),
resolved AS (
  SELECT c.rid,
         CASE WHEN bool_and(p.path IS NOT NULL AND c.code <> '' AND NOT contains(c.code, ' '))
              THEN list(p.path ORDER BY c.pos) END AS categories
  FROM codes c LEFT JOIN paths p ON p.code = c.code GROUP BY c.rid)
SELECT r.*, s.categories FROM r JOIN resolved s USING (rid)
"""


def product_categories_sql(paths_sql: str) -> str:
    return f"SELECT feed_day, productCode, categories FROM ({categorized_rows_sql(paths_sql)})"


def records_sql(paths_sql: str) -> str:
    """(feed_day, key, record fields) of the accepted row chosen per day and key."""
    from stockroom.plans.refresh_jobs import DEDUPE_ORDER_SQL

    bad_price = BAD_DECIMAL_SQL.format(c="salePrice") + " OR " + BAD_DECIMAL_SQL.format(c="listPrice")
    return f"""
WITH c AS ({categorized_rows_sql(paths_sql)}),
a AS (SELECT *, {KEY_SQL.format(c="productCode")} AS key FROM c
      WHERE categories IS NOT NULL AND ({QTY_SQL}) IS NOT NULL AND NOT ({bad_price})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed_day, key ORDER BY {DEDUPE_ORDER_SQL}) AS rn
           FROM a WHERE key IS NOT NULL)
SELECT feed_day, key, {ID_SQL} AS id, {_c('summary')} AS title, {_c('description')} AS description,
       categories, {ATTRIBUTES_SQL} AS attributes, {TAGS_SQL} AS tags, {PRICE_INFO_SQL} AS priceInfo,
       {AVAILABILITY_SQL} AS availability, {QTY_SQL} AS availableQuantity, {_c('product_global_url')} AS uri,
       {IMAGES_SQL} AS images, {SIZES_SQL} AS sizes, {MATERIALS_SQL} AS materials,
       sap_heelType, sap_toeShape, silhouette, cell,
       {", ".join(_c(x) + " AS c_" + x for x in ["prod_categ", "sap_silhouette", "sap_upper", "sap_heelType", "sap_toeShape", "silhouette", "materialUpper", "materialMain"])}
FROM ranked WHERE rn = 1
"""


def map_products_sql(paths_sql: str) -> str:
    return f"""
SELECT feed_day, productCode, {ID_SQL} AS id, 'PRIMARY' AS type, {ID_SQL} AS primaryProductId, categories,
       {_c('summary')} AS title, {_c('description')} AS description, {ATTRIBUTES_SQL} AS attributes,
       {TAGS_SQL} AS tags, {PRICE_INFO_SQL} AS priceInfo, {AVAILABILITY_SQL} AS availability,
       {QTY_SQL} AS availableQuantity, [] AS fulfillmentInfo, {_c('product_global_url')} AS uri,
       {IMAGES_SQL} AS images, NULL AS audience, {SIZES_SQL} AS sizes, {MATERIALS_SQL} AS materials
FROM ({categorized_rows_sql(paths_sql)})
"""


def conform_catalog_sql(paths_sql: str) -> str:
    key = KEY_SQL.format(c="productCode")
    bad_price = BAD_DECIMAL_SQL.format(c="salePrice") + " OR " + BAD_DECIMAL_SQL.format(c="listPrice")
    return f"""
SELECT feed_day, NULL::VARCHAR AS name, {ID_SQL} AS id, 'PRIMARY' AS type, {ID_SQL} AS primaryProductId,
       []::VARCHAR[] AS collectionMemberIds, NULL::VARCHAR AS gtin, categories, {_c('summary')} AS title,
       []::VARCHAR[] AS brands, {_c('description')} AS description, NULL::VARCHAR AS languageCode,
       {ATTRIBUTES_SQL} AS attributes, {TAGS_SQL} AS tags, {PRICE_INFO_SQL} AS priceInfo, NULL AS rating,
       NULL::VARCHAR AS expireTime, NULL AS ttl, NULL::VARCHAR AS availableTime, {AVAILABILITY_SQL} AS availability,
       {QTY_SQL} AS availableQuantity, [] AS fulfillmentInfo, {_c('product_global_url')} AS uri,
       {IMAGES_SQL} AS images, NULL AS audience, NULL AS colorInfo, {SIZES_SQL} AS sizes,
       {MATERIALS_SQL} AS materials, []::VARCHAR[] AS patterns, []::VARCHAR[] AS conditions,
       NULL::VARCHAR AS retrievableFields, NULL::VARCHAR AS publishTime, [] AS promotions
FROM ({categorized_rows_sql(paths_sql)})
WHERE ({key}) IS NOT NULL AND categories IS NOT NULL AND ({QTY_SQL}) IS NOT NULL AND NOT ({bad_price})
"""
