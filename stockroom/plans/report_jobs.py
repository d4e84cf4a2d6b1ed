"""Reports over feed rows and loaded records: facets, prices, profiles, audits.

Records are the stored-shape records of the rows chosen per (feed_day, key),
so each record is one product of one snapshot. Counting "distinct products"
is then a plain count after de-duplicating values *within* a record, which
keeps every report a single aggregation with a map-side combine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.folding import folded, folded_title
from stockroom.functions.rules import INDEXABLE_KEY_PATTERN, department, merge_key
from stockroom.functions.schema import DEDUPE_ORDER, NEW_LAYOUT_COLUMNS
from stockroom.operators.mapping import accepted
from stockroom.operators.merge import merged_catalog, stored_passthrough
from stockroom.plans.context import DEFAULT_DAY, CatalogData, as_date
from stockroom.plans.refresh_jobs import merge_snapshot

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Limits the downstream retail service documents for product records.
MAX_TAGS, MAX_TAG_LENGTH = 250, 1000
MAX_ATTRIBUTES, MAX_ATTRIBUTE_TEXT_LENGTH, MAX_ATTRIBUTE_VALUES = 200, 256, 400
MAX_MATERIALS, MAX_MATERIAL_LENGTH = 20, 128


def _count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def _day_start_micros(day: Column) -> Column:
    return F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY)


def _value_counts(records: DataFrame, values: Column, name: str) -> DataFrame:
    exploded = records.select("feed_day", F.explode(F.array_distinct(values)).alias(name))
    return exploded.groupBy("feed_day", name).agg(_count("products"))


def attribute_facets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per attribute key and value, per snapshot."""
    records = CatalogData(spark, data_dir).records()
    entries = F.flatten(
        F.transform(
            "attributes",
            lambda a: F.transform(
                a["value"]["text"],
                lambda t: F.struct(
                    a["key"].alias("attr_key"),
                    t.alias("value"),
                    a["value"]["searchable"].alias("searchable"),
                    a["value"]["indexable"].alias("indexable"),
                ),
            ),
        )
    )
    exploded = records.select("feed_day", F.explode(F.array_distinct(entries)).alias("e")).select("feed_day", "e.*")
    return exploded.groupBy("feed_day", "attr_key", "value").agg(
        _count("products"), F.max("searchable").alias("searchable"), F.max("indexable").alias("indexable")
    )


def tag_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _value_counts(CatalogData(spark, data_dir).records(), F.col("tags"), "tag")


def material_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _value_counts(CatalogData(spark, data_dir).records(), F.col("materials"), "material")


def size_label_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-stock products offering each size label, per snapshot."""
    records = CatalogData(spark, data_dir).records().where(F.col("availability") == "IN_STOCK")
    return _value_counts(records, F.col("sizes"), "label")


def department_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale price summary per top-level department and snapshot."""
    records = CatalogData(spark, data_dir).records()
    price = F.col("priceInfo.price")
    return records.groupBy("feed_day", department(F.col("categories")).alias("department")).agg(
        _count("products"),
        F.count(price).alias("priced"),
        F.min(price).alias("min_price"),
        F.avg(price).alias("avg_price"),
        F.max(price).alias("max_price"),
    )


def discount_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold below list price, with the discount in percent."""
    records = CatalogData(spark, data_dir).records()
    price, orig = F.col("priceInfo.price"), F.col("priceInfo.originalPrice")
    return records.where(price.isNotNull() & orig.isNotNull() & (orig > 0) & (price < orig)).select(
        "feed_day",
        "key",
        price.alias("price"),
        orig.alias("original_price"),
        (F.lit(100.0) * (F.lit(1.0) - price / orig)).alias("discount_pct"),
    )


def prior_lowest_prices_job(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Discounts beside the lowest price of the time before they began.

    A discount lasts over all feed days on end that list it. ``genuine`` says
    whether the price is below every price of the ``days`` before its start.
    """
    data = CatalogData(spark, data_dir)
    feed_days = F.array(*[F.lit(d) for d in data.feed_days()]).cast("array<date>")
    price, listed = F.col("priceInfo.price"), F.col("priceInfo.originalPrice")
    discounted = F.coalesce((listed > 0) & (price < listed), F.lit(False))
    prices = data.records().select("feed_day", "key", price.alias("price"), discounted.alias("discounted"))
    before = Window.partitionBy("key").orderBy(F.unix_date("feed_day")).rangeBetween(-days, -1)
    prices = prices.withColumn("lowest", F.min(F.when(F.col("price") > 0, F.col("price"))).over(before))
    in_order = Window.partitionBy("key").orderBy("feed_day")
    number = F.array_position(feed_days, F.col("feed_day"))
    # a day goes on with the discount if the feed day before it has it too
    goes_on = F.lag("discounted").over(in_order) & (F.lag(number).over(in_order) == number - 1)
    begins = F.when(~F.coalesce(goes_on, F.lit(False)), F.struct(F.col("feed_day").alias("started"), F.col("lowest").alias("prior_lowest")))
    prices = prices.withColumn("begins", begins).where("discounted")
    run = prices.withColumn("run", F.last("begins", ignorenulls=True).over(in_order))
    return run.select("feed_day", "key", "price", "run.*", (F.col("price") < F.col("run.prior_lowest")).alias("genuine"))


def refreshed_catalog(spark: SparkSession, data_dir: str, day: str | dt.date) -> DataFrame:
    """The catalog one refresh would publish, without writing it."""
    data = CatalogData(spark, data_dir)
    merged = merge_snapshot(data.annotated(as_date(day)), data.stored, data.config)
    return merged_catalog(merged, stored_passthrough(data.stored))


def availability_by_department_job(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Stock state per department of the refreshed catalog."""
    catalog = refreshed_catalog(spark, data_dir, day)
    a = F.col("availability")
    in_stock = a == "IN_STOCK"
    return catalog.groupBy(department(F.col("categories")).alias("department")).agg(
        F.count(F.when(in_stock, 1)).alias("in_stock"),
        F.count(F.when(a == "OUT_OF_STOCK", 1)).alias("out_of_stock"),
        F.count(F.when(a.isNull() | ~a.isin("IN_STOCK", "OUT_OF_STOCK"), 1)).alias("other"),
        F.coalesce(F.sum(F.when(in_stock, F.col("availableQuantity"))), F.lit(0)).cast("bigint").alias("units"),
    )


def missing_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded products whose image address is blank or only white space."""
    records = CatalogData(spark, data_dir).records()
    uri = F.get(F.col("images"), 0)["uri"]
    return records.where(uri.rlike(r"(?U)^\s*$")).select("feed_day", "key", "title")


def top_codes_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k product codes with the most feed rows, with their share of all rows."""
    rows = CatalogData(spark, data_dir).rows
    total = rows.count()
    per_code = rows.groupBy("productCode").agg(_count("rows"))
    top = per_code.orderBy(F.col("rows").desc(), F.col("productCode").asc()).limit(k)
    # the window runs over the k rows left after the distributed top-k
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("productCode").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "productCode",
        "rows",
        (F.col("rows") / F.lit(float(total) if total else None)).alias("share"),
    )


def _stacked_cells(rows: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("cell")) for c in columns])
    return rows.select(F.explode(pairs).alias("p")).select("p.*")


def value_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of one column that differ only in case or surrounding spaces."""
    data = CatalogData(spark, data_dir)
    cells = _stacked_cells(data.rows, data.config.profiled_columns)
    per_value = cells.where(F.col("cell").isNotNull() & (F.col("cell") != "")).groupBy("column_name", "cell").agg(
        _count("n")
    )
    normalized = per_value.withColumn("normalized", folded(F.col("cell")))
    grouped = normalized.groupBy("column_name", "normalized").agg(
        F.array_sort(F.collect_list("cell")).alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )
    return grouped.where(F.size("variants") >= 2)


def attribute_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each configured column is filled among the chosen rows, per day."""
    data = CatalogData(spark, data_dir)
    chosen = data.choices().where(F.col("chosen").isNotNull()).select("feed_day", "chosen.*")
    cols = data.config.profiled_columns
    aggs = [_count("n")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.when(F.col(c) != "", 1)).alias(f"f{i}"))
        aggs.append(F.count(F.when(F.col(f"nulls.{c}"), 1)).alias(f"m{i}"))
    per_day = chosen.groupBy("feed_day").agg(*aggs)
    stacked = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"f{i}").alias("filled"), F.col(f"m{i}").alias("missing"))
            for i, c in enumerate(cols)
        ]
    )
    out = per_day.select("feed_day", "n", F.explode(stacked).alias("s")).select("feed_day", "n", "s.*")
    return out.select(
        "feed_day",
        "column_name",
        F.col("filled").cast("bigint").alias("filled"),
        F.col("missing").cast("bigint").alias("missing"),
        (F.col("filled") / F.col("n")).alias("share"),
    )


def _presence(data: CatalogData) -> DataFrame:
    """(key, feed_day) for every day a key has any row, rejected or not."""
    return (
        data.rows.select(merge_key(F.col("productCode")).alias("key"), "feed_day")
        .where(F.col("key").isNotNull())
        .distinct()
    )


def product_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last snapshot of each key and the days it was missing in between."""
    present = _presence(CatalogData(spark, data_dir))
    per_key = present.groupBy("key").agg(
        F.min("feed_day").alias("first_day"), F.max("feed_day").alias("last_day"), _count("days_present")
    )
    span = F.datediff("last_day", "first_day") + 1
    return per_key.select(
        "key",
        "first_day",
        "last_day",
        F.col("days_present").cast("int").alias("days_present"),
        (span - F.col("days_present")).cast("int").alias("gaps"),
    )


def flapping_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys absent from one snapshot but present the day before and the day after."""
    present = _presence(CatalogData(spark, data_dir))
    after = present.select("key", F.date_add("feed_day", 1).alias("feed_day"))
    before = present.select("key", F.date_sub("feed_day", 1).alias("feed_day"))
    between = after.join(before, ["key", "feed_day"])
    return between.join(present, ["key", "feed_day"], "left_anti").select("feed_day", "key")


def file_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each delivered file arrived relative to its snapshot day."""
    rows = CatalogData(spark, data_dir).rows
    per_file = rows.groupBy("source_file", "feed_day").agg(
        _count("rows"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")
    )
    hours = (F.unix_micros("first_received") - _day_start_micros(F.col("feed_day"))) / F.lit(MICROS_PER_HOUR)
    return per_file.select("source_file", "feed_day", "rows", "first_received", "last_received", hours.alias("hours_after_day"))


def _late() -> Column:
    return F.unix_micros("received_at") >= _day_start_micros(F.col("feed_day")) + F.lit(MICROS_PER_DAY)


def late_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows received after their snapshot day was over."""
    rows = CatalogData(spark, data_dir).rows
    end = _day_start_micros(F.col("feed_day")) + F.lit(MICROS_PER_DAY)
    return rows.where(_late()).select(
        "feed_day",
        "productCode",
        "source_file",
        "received_at",
        ((F.unix_micros("received_at") - end) / F.lit(MICROS_PER_HOUR)).alias("hours_late"),
    )


def repeated_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows delivered more than once, identical in every column."""
    rows = CatalogData(spark, data_dir).rows
    return (
        rows.groupBy(*rows.columns)
        .agg(_count("copies"))
        .where(F.col("copies") > 1)
        .select("feed_day", "productCode", "source_file", "received_at", "copies")
    )


def feed_day_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, distinct products, files and problem counts of each daily snapshot."""
    data = CatalogData(spark, data_dir)
    annotated = data.annotated()
    rows = data.rows
    base = annotated.groupBy("feed_day").agg(
        _count("rows"),
        F.count(F.when(~accepted(), 1)).alias("rejected"),
        F.count(F.when(F.col("malformed"), 1)).alias("malformed_sizes"),
        F.count(F.when(_late(), 1)).alias("late"),
        F.count(F.when(F.col("summary") == "", 1)).alias("blank_titles"),
        F.count(F.when(F.col("sap_heelType").isNull(), 1)).alias("old_layout"),
    )

    def distinct_per_day(df: DataFrame, cols: list[Column], name: str) -> DataFrame:
        return df.select("feed_day", *cols).distinct().groupBy("feed_day").agg(_count(name))

    codes = distinct_per_day(rows.where(F.col("productCode").isNotNull()), [F.col("productCode")], "codes")
    keys = distinct_per_day(
        rows.select("feed_day", merge_key(F.col("productCode")).alias("key")).where(F.col("key").isNotNull()),
        [F.col("key")],
        "keys",
    )
    files = distinct_per_day(rows.where(F.col("source_file").isNotNull()), [F.col("source_file")], "files")
    distinct_rows = rows.distinct().groupBy("feed_day").agg(_count("distinct_rows"))
    out = base.join(codes, "feed_day", "left").join(keys, "feed_day", "left").join(files, "feed_day", "left")
    out = out.join(distinct_rows, "feed_day", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "feed_day",
        z("rows"),
        z("codes"),
        z("keys"),
        z("files"),
        z("rejected"),
        z("malformed_sizes"),
        z("late"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeats"),
        z("blank_titles"),
        z("old_layout"),
    )


def price_relation_issues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded products with missing or negative prices, or a sale above list price."""
    records = CatalogData(spark, data_dir).records()
    p, o = F.col("priceInfo.price"), F.col("priceInfo.originalPrice")
    issues = F.array_compact(
        F.array(
            F.when(p.isNull(), F.lit("missing_price")),
            F.when(o.isNull(), F.lit("missing_list_price")),
            F.when((p < 0) | (o < 0), F.lit("negative")),
            F.when(p.isNotNull() & o.isNotNull() & (p > o), F.lit("sale_above_list")),
        )
    )
    return records.select("feed_day", "key", F.explode(issues).alias("issue"))


def old_layout_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files written in an older layout that lacks attribute columns."""
    rows = CatalogData(spark, data_dir).rows
    any_null = F.lit(False)
    for c in NEW_LAYOUT_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    per_file = rows.where(any_null).groupBy("source_file", "feed_day").agg(
        _count("rows"), *[F.max(F.col(c).isNull()).alias(f"null_{c}") for c in NEW_LAYOUT_COLUMNS]
    )
    missing = F.array_compact(F.array(*[F.when(F.col(f"null_{c}"), F.lit(c)) for c in NEW_LAYOUT_COLUMNS]))
    return per_file.select("source_file", "feed_day", "rows", missing.alias("missing"))


def key_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that two or more code spellings reach within one day."""
    rows = CatalogData(spark, data_dir).rows
    keyed = rows.select("feed_day", "productCode", merge_key(F.col("productCode")).alias("key")).where(
        F.col("key").isNotNull()
    )
    per_spelling = keyed.groupBy("feed_day", "key", "productCode").agg(_count("n"))
    grouped = per_spelling.groupBy("feed_day", "key").agg(
        F.array_sort(F.collect_list("productCode")).alias("spellings"), F.sum("n").cast("bigint").alias("rows")
    )
    return grouped.where(F.size("spellings") >= 2)


def catalog_duplicate_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids stored more than once (by integer value, or by text)."""
    stored = CatalogData(spark, data_dir).stored
    key = merge_key(F.col("id"))
    ident = F.struct(key.alias("k"), F.when(key.isNull(), F.col("id")).alias("t"))
    grouped = stored.groupBy(ident.alias("ident")).agg(F.min("id").alias("id"), _count("copies"))
    return grouped.where(F.col("copies") >= 2).select("id", "copies")


def limit_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records breaking the downstream limits on tags, attributes and materials."""
    records = CatalogData(spark, data_dir).records()
    tags, attrs, mats = F.col("tags"), F.col("attributes"), F.col("materials")

    def rule(field: str, rule_name: str, broken: Column) -> Column:
        return F.when(broken, F.struct(F.lit(field).alias("field"), F.lit(rule_name).alias("rule")))

    checks = F.array_compact(
        F.array(
            rule("tags", "too_many", F.size(tags) > MAX_TAGS),
            rule("tags", "too_long", F.exists(tags, lambda t: F.length(t) > MAX_TAG_LENGTH)),
            rule("attributes", "too_many", F.size(attrs) > MAX_ATTRIBUTES),
            rule(
                "attributes",
                "too_long",
                F.exists(attrs, lambda a: F.exists(a["value"]["text"], lambda t: F.length(t) > MAX_ATTRIBUTE_TEXT_LENGTH)),
            ),
            rule(
                "attributes",
                "too_many_values",
                F.exists(
                    attrs,
                    lambda a: (F.size(a["value"]["text"]) > MAX_ATTRIBUTE_VALUES)
                    | (F.size(a["value"]["numbers"]) > MAX_ATTRIBUTE_VALUES),
                ),
            ),
            rule(
                "attributes",
                "bad_key",
                F.exists(attrs, lambda a: a["value"]["indexable"] & ~a["key"].rlike(INDEXABLE_KEY_PATTERN)),
            ),
            rule("materials", "too_many", F.size(mats) > MAX_MATERIALS),
            rule("materials", "too_long", F.exists(mats, lambda m: F.length(m) > MAX_MATERIAL_LENGTH)),
        )
    )
    return records.select("feed_day", "key", F.explode(checks).alias("c")).select("feed_day", "key", "c.field", "c.rule")


def orphan_catalog_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products that no daily snapshot mentions at all."""
    data = CatalogData(spark, data_dir)
    seen = _presence(data).select("key").distinct()
    return data.stored_dedup.join(seen, "key", "left_anti").select(
        "key", F.col("rec.title").alias("title"), F.col("rec.availability").alias("availability")
    )


def returning_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored out-of-stock products that come back in stock in a later snapshot."""
    data = CatalogData(spark, data_dir)
    out = data.stored_dedup.where(
        (F.col("rec.availability") == "OUT_OF_STOCK") | (F.col("rec.availableQuantity") <= 0)
    ).select("key")
    back = data.records().where(F.col("availableQuantity") > 0)
    first = back.groupBy("key").agg(F.min(F.struct("feed_day", "availableQuantity")).alias("f"))
    return out.join(first, "key").select(
        "key", F.col("f.feed_day").alias("first_day"), F.col("f.availableQuantity").alias("quantity")
    )


def duplicate_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different products sharing a title in a snapshot, ignoring case and spacing."""
    chosen = CatalogData(spark, data_dir).choices().where(F.col("chosen").isNotNull())
    titles = chosen.select("feed_day", "key", F.col("chosen.summary").alias("title"))
    distinct_titles = titles.select("title").distinct().withColumn("normalized", folded_title(F.col("title")))
    normalized = titles.join(distinct_titles, "title").where(F.col("normalized") != "")
    grouped = normalized.groupBy("feed_day", "normalized").agg(F.array_sort(F.collect_list("key")).alias("keys"))
    return grouped.where(F.size("keys") >= 2)


def approx_distinct_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct product keys per snapshot day."""
    rows = CatalogData(spark, data_dir).rows
    return rows.groupBy("feed_day").agg(
        F.approx_count_distinct(merge_key(F.col("productCode")), rsd=0.01).cast("bigint").alias("estimate")
    )


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile sale price per department and day."""
    records = CatalogData(spark, data_dir).records()
    price = F.col("priceInfo.price")
    q = F.percentile_approx(price, [0.5, 0.9], 10000)
    grouped = records.where(price.isNotNull()).groupBy(
        "feed_day", department(F.col("categories")).alias("department")
    ).agg(_count("n"), q.alias("q"))
    return grouped.select("feed_day", "department", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def snapshot_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products added, removed or changed between consecutive daily snapshots."""
    data = CatalogData(spark, data_dir)
    days = data.feed_days()
    compared = [c for c in DEDUPE_ORDER if c != "productCode"]
    chosen = data.choices().where(F.col("chosen").isNotNull()).select(
        "feed_day", "key", F.struct(*[F.col(f"chosen.{c}") for c in compared]).alias("row")
    )
    today = chosen.select("feed_day", "key", F.col("row").alias("now"))
    yesterday = chosen.select(F.date_add("feed_day", 1).alias("feed_day"), "key", F.col("row").alias("before"))
    j = today.join(yesterday, ["feed_day", "key"], "full")
    change = (
        F.when(F.col("before").isNull(), F.lit("added"))
        .when(F.col("now").isNull(), F.lit("removed"))
        .when(F.col("now") != F.col("before"), F.lit("changed"))
    )
    later_days = [F.lit(d) for d in days[1:]]
    scope = F.col("feed_day").isin(*later_days) if later_days else F.lit(False)
    return j.where(scope).select("feed_day", "key", change.alias("change")).where(F.col("change").isNotNull())


def flatten_catalog_job(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """The refreshed catalog as one plain row per product."""
    catalog = refreshed_catalog(spark, data_dir, day)
    return catalog.select(
        "id",
        "title",
        "availability",
        "availableQuantity",
        F.col("priceInfo.price").alias("price"),
        F.col("priceInfo.originalPrice").alias("original_price"),
        F.col("priceInfo.currencyCode").alias("currency"),
        F.get(F.col("categories"), 0).alias("first_category"),
        F.size("categories").cast("int").alias("categories"),
        F.size("tags").cast("int").alias("tags"),
        F.size("attributes").cast("int").alias("attributes"),
        F.size("sizes").cast("int").alias("sizes"),
        F.size("materials").cast("int").alias("materials"),
        F.get(F.col("images"), 0)["uri"].alias("image_uri"),
    )


# DuckDB statements of the reports over the raw tables, used to check the jobs
# above. ``records`` is the chosen accepted row per (feed_day, key) with its
# record fields; see feed_jobs.records_sql.
def _records(paths_sql: str) -> str:
    from stockroom.plans.feed_jobs import records_sql

    return f"WITH records AS ({records_sql(paths_sql)})"


DEPARTMENT_SQL = "CASE WHEN len(categories) > 0 THEN split_part(categories[1], ' > ', 1) END"


def tag_counts_sql(paths_sql: str) -> str:
    return f"""{_records(paths_sql)}
SELECT feed_day, tag, count(*) AS products
FROM (SELECT DISTINCT feed_day, key, unnest(tags) AS tag FROM records) GROUP BY 1, 2"""


def material_counts_sql(paths_sql: str) -> str:
    return f"""{_records(paths_sql)}
SELECT feed_day, material, count(*) AS products
FROM (SELECT DISTINCT feed_day, key, unnest(materials) AS material FROM records) GROUP BY 1, 2"""


def size_label_counts_sql(paths_sql: str) -> str:
    return f"""{_records(paths_sql)}
SELECT feed_day, label, count(*) AS products
FROM (SELECT DISTINCT feed_day, key, unnest(sizes) AS label FROM records WHERE availability = 'IN_STOCK')
GROUP BY 1, 2"""


def attribute_facets_sql(paths_sql: str) -> str:
    return f"""{_records(paths_sql)},
e AS (SELECT feed_day, key, unnest(attributes) AS a FROM records),
v AS (SELECT DISTINCT feed_day, key, a.key AS attr_key, unnest(a.value.text) AS value,
             a.value.searchable AS searchable, a.value.indexable AS indexable FROM e)
SELECT feed_day, attr_key, value, count(*) AS products, bool_or(searchable) AS searchable,
       bool_or(indexable) AS indexable
FROM v GROUP BY 1, 2, 3"""


def department_prices_sql(paths_sql: str) -> str:
    return f"""{_records(paths_sql)}
SELECT feed_day, {DEPARTMENT_SQL} AS department, count(*) AS products, count(priceInfo.price) AS priced,
       min(priceInfo.price) AS min_price, avg(priceInfo.price) AS avg_price, max(priceInfo.price) AS max_price
FROM records GROUP BY 1, 2"""


def discount_report_sql(paths_sql: str) -> str:
    return f"""{_records(paths_sql)}
SELECT feed_day, key, priceInfo.price AS price, priceInfo.originalPrice AS original_price,
       100 * (1 - priceInfo.price / priceInfo.originalPrice) AS discount_pct
FROM records
WHERE priceInfo.price IS NOT NULL AND priceInfo.originalPrice IS NOT NULL
  AND priceInfo.originalPrice > 0 AND priceInfo.price < priceInfo.originalPrice"""


def missing_images_sql(paths_sql: str) -> str:
    return f"""{_records(paths_sql)}
SELECT feed_day, key, title FROM records WHERE trim(images[1].uri) = '' OR regexp_full_match(images[1].uri, '\\s*')"""


def price_relation_issues_sql(paths_sql: str) -> str:
    return f"""{_records(paths_sql)},
p AS (SELECT feed_day, key, priceInfo.price AS p, priceInfo.originalPrice AS o FROM records)
SELECT feed_day, key, 'missing_price' AS issue FROM p WHERE p IS NULL
UNION ALL SELECT feed_day, key, 'missing_list_price' FROM p WHERE o IS NULL
UNION ALL SELECT feed_day, key, 'negative' FROM p WHERE p < 0 OR o < 0
UNION ALL SELECT feed_day, key, 'sale_above_list' FROM p WHERE p > o"""


def attribute_coverage_sql(paths_sql: str) -> str:
    cols = ["prod_categ", "sap_silhouette", "sap_upper", "sap_heelType", "sap_toeShape", "silhouette",
            "materialUpper", "materialMain"]
    parts = " UNION ALL ".join(
        f"SELECT feed_day, '{c}' AS column_name, count(*) FILTER (WHERE c_{c} <> '') AS filled, "
        + (f"count(*) FILTER (WHERE {c} IS NULL)" if c in ("sap_heelType", "sap_toeShape", "silhouette") else "0")
        + f" AS missing, count(*) FILTER (WHERE c_{c} <> '') / count(*) AS share FROM records GROUP BY 1"
        for c in cols
    )
    return f"{_records(paths_sql)} {parts}"


def breadcrumb_counts_sql(paths_sql: str) -> str:
    return f"""{_records(paths_sql)}
SELECT feed_day, path, count(*) AS products
FROM (SELECT DISTINCT feed_day, key, unnest(categories) AS path FROM records) GROUP BY 1, 2"""


TOP_CODES_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, productCode)::INTEGER AS rank, productCode, n AS rows,
       n / (SELECT count(*) FROM product_rows) AS share
FROM (SELECT productCode, count(*) AS n FROM product_rows GROUP BY 1)
ORDER BY n DESC, productCode LIMIT 10
"""

PRESENCE_SQL = """
SELECT DISTINCT {key} AS key, feed_day FROM product_rows WHERE {key} IS NOT NULL
"""


def _presence_sql() -> str:
    from stockroom.plans.feed_jobs import KEY_SQL

    return PRESENCE_SQL.format(key=KEY_SQL.format(c="productCode"))


PRODUCT_LIFECYCLE_SQL = f"""
WITH p AS ({_presence_sql()})
SELECT key, min(feed_day) AS first_day, max(feed_day) AS last_day, count(*)::INTEGER AS days_present,
       (date_diff('day', min(feed_day), max(feed_day)) + 1 - count(*))::INTEGER AS gaps
FROM p GROUP BY key
"""

FLAPPING_PRODUCTS_SQL = f"""
WITH p AS ({_presence_sql()})
SELECT (a.feed_day + 1)::DATE AS feed_day, a.key FROM p a
JOIN p b ON b.key = a.key AND b.feed_day = a.feed_day + 2
WHERE NOT EXISTS (SELECT 1 FROM p c WHERE c.key = a.key AND c.feed_day = a.feed_day + 1)
"""

FILE_ARRIVALS_SQL = """
SELECT source_file, feed_day, count(*) AS rows, min(received_at) AS first_received,
       max(received_at) AS last_received,
       (epoch_us(min(received_at)) - epoch_us(feed_day::TIMESTAMP)) / 3600000000.0 AS hours_after_day
FROM product_rows GROUP BY 1, 2
"""

LATE_ROWS_SQL = """
SELECT feed_day, productCode, source_file, received_at,
       (epoch_us(received_at) - epoch_us((feed_day + 1)::TIMESTAMP)) / 3600000000.0 AS hours_late
FROM product_rows WHERE epoch_us(received_at) >= epoch_us((feed_day + 1)::TIMESTAMP)
"""

REPEATED_ROWS_SQL = """
SELECT feed_day, productCode, source_file, received_at, count(*) AS copies
FROM product_rows
GROUP BY productCode, summary, description, category, categoryGallery, salePrice, listPrice, inventory,
         product_global_url, main_sq_gy_800X800, sizes, prod_categ, sap_silhouette, sap_upper, sap_heelType,
         sap_toeShape, silhouette, materialUpper, materialMain, feed_day, received_at, source_file
HAVING count(*) > 1
"""

OLD_LAYOUT_FILES_SQL = """
SELECT source_file, feed_day, count(*) AS rows,
       list_filter(['sap_heelType', 'sap_toeShape', 'silhouette'],
                   lambda c: (c = 'sap_heelType' AND bool_or(sap_heelType IS NULL))
                          OR (c = 'sap_toeShape' AND bool_or(sap_toeShape IS NULL))
                          OR (c = 'silhouette' AND bool_or(silhouette IS NULL))) AS missing
FROM product_rows WHERE sap_heelType IS NULL OR sap_toeShape IS NULL OR silhouette IS NULL
GROUP BY 1, 2
"""


def _key_collisions_sql() -> str:
    from stockroom.plans.feed_jobs import KEY_SQL

    key = KEY_SQL.format(c="productCode")
    return f"""
SELECT feed_day, {key} AS key, list_sort(list(DISTINCT productCode)) AS spellings, count(*) AS rows
FROM product_rows WHERE {key} IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT productCode) >= 2
"""


KEY_COLLISIONS_SQL = _key_collisions_sql()

CATALOG_DUPLICATE_IDS_SQL = """
WITH s AS (SELECT id, CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+')
                           THEN try_cast(trim(id, ' ') AS BIGINT) END AS k FROM catalog_snapshot)
SELECT min(id) AS id, count(*) AS copies FROM s
GROUP BY k, CASE WHEN k IS NULL THEN id END HAVING count(*) >= 2
"""



def _orphans_sql() -> str:
    from stockroom.plans.refresh_jobs import DEDUPE_STORED_SQL

    return f"""
WITH kept AS ({DEDUPE_STORED_SQL}),
full_kept AS (
  SELECT k.key, s.title, s.availability FROM kept k
  JOIN (SELECT *, row_number() OVER (
            PARTITION BY CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+')
                              THEN try_cast(trim(id, ' ') AS BIGINT) END
            ORDER BY title NULLS FIRST, description NULLS FIRST, priceInfo.price NULLS FIRST,
                     priceInfo.originalPrice NULLS FIRST, availableQuantity NULLS FIRST,
                     availability NULLS FIRST, categories NULLS FIRST) AS rn,
               CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+')
                    THEN try_cast(trim(id, ' ') AS BIGINT) END AS key
        FROM catalog_snapshot) s ON s.key = k.key AND s.rn = 1),
p AS ({_presence_sql()})
SELECT key, title, availability FROM full_kept WHERE key NOT IN (SELECT key FROM p)
"""


ORPHAN_CATALOG_PRODUCTS_SQL = _orphans_sql()


def feed_day_profile_sql(paths_sql: str) -> str:
    from stockroom.plans.feed_jobs import BAD_DECIMAL_SQL, KEY_SQL, SIZE_MALFORMED_SQL, categorized_rows_sql

    key = KEY_SQL.format(c="productCode")
    qty = KEY_SQL.format(c="inventory")
    bad_price = BAD_DECIMAL_SQL.format(c="salePrice") + " OR " + BAD_DECIMAL_SQL.format(c="listPrice")
    return f"""
WITH c AS ({categorized_rows_sql(paths_sql)}),
d AS (SELECT feed_day, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (rid, cell, categories) FROM c) GROUP BY 1)
SELECT c.feed_day, count(*) AS rows, count(DISTINCT productCode) AS codes, count(DISTINCT {key}) AS keys,
       count(DISTINCT source_file) AS files,
       count(*) FILTER (WHERE categories IS NULL OR ({key}) IS NULL OR ({qty}) IS NULL OR ({bad_price})) AS rejected,
       count(*) FILTER (WHERE {SIZE_MALFORMED_SQL}) AS malformed_sizes,
       count(*) FILTER (WHERE epoch_us(received_at) >= epoch_us((c.feed_day + 1)::TIMESTAMP)) AS late,
       count(*) - any_value(d.n) AS repeats,
       count(*) FILTER (WHERE summary = '') AS blank_titles,
       count(*) FILTER (WHERE sap_heelType IS NULL) AS old_layout
FROM c JOIN d USING (feed_day) GROUP BY c.feed_day
"""


def snapshot_diff_sql(paths_sql: str) -> str:
    from stockroom.plans.refresh_jobs import DEDUPE_ORDER_SQL, accepted_rows_sql

    cols = ["summary", "description", "category", "categoryGallery", "salePrice", "listPrice", "inventory",
            "product_global_url", "main_sq_gy_800X800", "sizes", "prod_categ", "sap_silhouette", "sap_upper",
            "sap_heelType", "sap_toeShape", "silhouette", "materialUpper", "materialMain"]
    row = "[" + ", ".join(f"coalesce({c}, '')" for c in cols) + "]"
    return f"""
WITH a AS ({accepted_rows_sql(paths_sql)}),
ch AS (SELECT feed_day, key, {row} AS r FROM (
         SELECT *, row_number() OVER (PARTITION BY feed_day, key ORDER BY {DEDUPE_ORDER_SQL}) AS rn FROM a)
       WHERE rn = 1),
days AS (SELECT DISTINCT feed_day FROM product_rows),
scope AS (SELECT feed_day FROM days WHERE feed_day > (SELECT min(feed_day) FROM days)),
j AS (
  SELECT coalesce(t.feed_day, (y.feed_day + 1)::DATE) AS feed_day, coalesce(t.key, y.key) AS key,
         CASE WHEN y.key IS NULL THEN 'added' WHEN t.key IS NULL THEN 'removed'
              WHEN t.r <> y.r THEN 'changed' END AS change
  FROM ch t FULL JOIN ch y ON t.key = y.key AND t.feed_day = y.feed_day + 1)
SELECT feed_day, key, change FROM j WHERE change IS NOT NULL AND feed_day IN (SELECT feed_day FROM scope)
"""


def returning_products_sql(paths_sql: str) -> str:
    from stockroom.plans.feed_jobs import records_sql
    from stockroom.plans.refresh_jobs import STORED_KEY_SQL

    return f"""
WITH records AS ({records_sql(paths_sql)}),
s AS (SELECT *, {STORED_KEY_SQL} AS key FROM catalog_snapshot),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY key ORDER BY title NULLS FIRST, description NULLS FIRST, priceInfo.price NULLS FIRST,
               priceInfo.originalPrice NULLS FIRST, availableQuantity NULLS FIRST, availability NULLS FIRST,
               categories NULLS FIRST) AS rn FROM s WHERE key IS NOT NULL) WHERE rn = 1),
out_keys AS (SELECT key FROM kept WHERE availability = 'OUT_OF_STOCK' OR availableQuantity <= 0),
back AS (SELECT key, feed_day, availableQuantity,
                row_number() OVER (PARTITION BY key ORDER BY feed_day) AS rn
         FROM records WHERE availableQuantity > 0)
SELECT b.key, b.feed_day AS first_day, b.availableQuantity AS quantity
FROM back b WHERE b.rn = 1 AND b.key IN (SELECT key FROM out_keys)
"""


def limit_audit_sql(paths_sql: str) -> str:
    return f"""{_records(paths_sql)}
SELECT feed_day, key, 'tags' AS field, 'too_many' AS rule FROM records WHERE len(tags) > 250
UNION ALL SELECT feed_day, key, 'tags', 'too_long' FROM records WHERE len(list_filter(tags, lambda t: length(t) > 1000)) > 0
UNION ALL SELECT feed_day, key, 'attributes', 'too_many' FROM records WHERE len(attributes) > 200
UNION ALL SELECT feed_day, key, 'attributes', 'too_long' FROM records
  WHERE len(list_filter(attributes, lambda a: len(list_filter(a.value.text, lambda t: length(t) > 256)) > 0)) > 0
UNION ALL SELECT feed_day, key, 'attributes', 'too_many_values' FROM records
  WHERE len(list_filter(attributes, lambda a: len(a.value.text) > 400 OR len(a.value.numbers) > 400)) > 0
UNION ALL SELECT feed_day, key, 'attributes', 'bad_key' FROM records
  WHERE len(list_filter(attributes, lambda a: a.value.indexable AND NOT regexp_full_match(a.key, '[a-zA-Z0-9][a-zA-Z0-9_]*'))) > 0
UNION ALL SELECT feed_day, key, 'materials', 'too_many' FROM records WHERE len(materials) > 20
UNION ALL SELECT feed_day, key, 'materials', 'too_long' FROM records
  WHERE len(list_filter(materials, lambda m: length(m) > 128)) > 0
"""
