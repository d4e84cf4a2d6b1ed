"""Feed rows to nested product records.

``annotate_rows`` adds, to every feed row, its merge key, its resolved
breadcrumbs and one flag per loading problem. ``record_columns`` and
``catalog_columns`` then shape the fields of the product record; they are
plain Column expressions, so a report that needs one field pays for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.rules import (
    DEFAULT_CONFIG,
    MappingConfig,
    attribute_list,
    category_cell,
    cell,
    image_list,
    integer_text,
    is_bad_decimal,
    merge_key,
    non_blank_list,
    price_info,
    size_parts,
    stock_status,
)
from stockroom.functions.schema import (
    AUDIENCE_TYPE,
    CATALOG_FIELDS,
    FEED_COLUMNS,
    NEW_LAYOUT_COLUMNS,
)
from stockroom.operators.hierarchy import resolve_category_cells
from stockroom.sources.workspace import run_folder

REASONS = ["bad_id", "bad_category", "bad_inventory", "bad_price"]


def with_feed_columns(rows: DataFrame) -> DataFrame:
    """The rows with the columns that files in the older layout lack, as null.

    Any other missing feed column raises: a feed without its product codes
    must not pass for one that lists no products.
    """
    missing = [c for c in FEED_COLUMNS if c not in rows.columns]
    required = [c for c in missing if c not in NEW_LAYOUT_COLUMNS]
    if required:
        raise ValueError(f"the feed lacks the columns {', '.join(required)}")
    return rows.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else rows


def quantity() -> Column:
    """Integer value of the inventory cell; null for '', 'NA', '4.0' and the like."""
    return integer_text(cell("inventory"))


def identity_fields() -> dict[str, Column]:
    pid = merge_key(F.col("productCode")).cast("string")
    return {
        "id": pid,
        "type": F.lit("PRIMARY"),
        "primaryProductId": pid,
        "title": cell("summary"),
        "description": cell("description"),
        "uri": cell("product_global_url"),
    }


def availability_fields() -> dict[str, Column]:
    q = quantity()
    return {"availability": stock_status(q), "availableQuantity": q}


def resolved_cells(rows: DataFrame, paths: DataFrame) -> DataFrame:
    """Breadcrumbs of every distinct category cell of ``rows``, ready to join on ``cell``.

    Where ``paths`` has a ``feed_day``, each row's codes resolve in the tree of its own day.

    The table is written to the shared checkpoint folder, so that Spark knows
    its size when it chooses how to join the wide feed rows with it.
    """
    spark = rows.sparkSession
    by = ("feed_day",) if "feed_day" in paths.columns else ()
    cells = rows.select(*by, category_cell(F.col("category"), F.col("categoryGallery")).alias("cell")).distinct()
    folder = run_folder(spark, "category-cells")
    resolve_category_cells(cells, paths, by).write.parquet(folder)
    return spark.read.parquet(folder)


def annotate_rows(rows: DataFrame, paths: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """Feed rows plus ``key``, ``categories`` and the problem flags.

    Breadcrumbs are resolved once per distinct category cell (see
    ``resolved_cells``) and joined back on that cell, so the wide product
    rows are never regrouped.
    """
    rows = with_feed_columns(rows).withColumn("cell", category_cell(F.col("category"), F.col("categoryGallery")))
    if resolved is None:
        resolved = resolved_cells(rows, paths)
    joined = rows.join(resolved, [c for c in resolved.columns if c != "categories"], "left")
    _, malformed = size_parts(F.col("sizes"))
    return joined.select(
        *[F.col(c) for c in rows.columns if c != "cell"],
        merge_key(F.col("productCode")).alias("key"),
        F.col("categories"),
        merge_key(F.col("productCode")).isNull().alias("bad_id"),
        F.col("categories").isNull().alias("bad_category"),
        quantity().isNull().alias("bad_inventory"),
        (is_bad_decimal(cell("salePrice")) | is_bad_decimal(cell("listPrice"))).alias("bad_price"),
        malformed.alias("malformed"),
    )


def accepted() -> Column:
    """True for an annotated row that rejected_products does not list."""
    return ~(F.col("bad_id") | F.col("bad_category") | F.col("bad_inventory") | F.col("bad_price"))


def reasons() -> Column:
    """The loading problems of an annotated row, in a fixed order."""
    return F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in REASONS]))


def record_fields(config: MappingConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Fields the loader fills, from raw feed columns plus ``categories``, in stored order."""
    labels, _ = size_parts(F.col("sizes"))
    ident = identity_fields()
    avail = availability_fields()
    return {
        "id": ident["id"],
        "type": ident["type"],
        "primaryProductId": ident["primaryProductId"],
        "categories": F.col("categories"),
        "title": ident["title"],
        "description": ident["description"],
        "attributes": attribute_list(config),
        "tags": non_blank_list(list(config.tags)),
        "priceInfo": price_info(F.col("salePrice"), F.col("listPrice")),
        "availability": avail["availability"],
        "availableQuantity": avail["availableQuantity"],
        "fulfillmentInfo": F.array().cast("array<struct<type:string,placeIds:array<string>>>"),
        "uri": ident["uri"],
        "images": image_list(F.col("main_sq_gy_800X800")),
        "audience": F.lit(None).cast(AUDIENCE_TYPE),
        "sizes": labels,
        "materials": non_blank_list(list(config.materials)),
    }


def record_columns(config: MappingConfig = DEFAULT_CONFIG) -> list[Column]:
    return [c.alias(name) for name, c in record_fields(config).items()]


def catalog_columns(config: MappingConfig = DEFAULT_CONFIG) -> list[Column]:
    """The 32 stored fields in stored order; unassigned ones null, arrays never null."""
    filled = record_fields(config)
    cols = []
    for name, dtype in CATALOG_FIELDS:
        if name in filled:
            c = filled[name].cast(dtype)
        else:
            c = F.lit(None).cast(dtype)
        if dtype.startswith("array<"):
            c = F.coalesce(c, F.array().cast(dtype))
        cols.append(c.alias(name))
    return cols


def catalog_record(config: MappingConfig = DEFAULT_CONFIG) -> Column:
    """The stored record of a feed row as one struct."""
    return F.struct(*catalog_columns(config))
