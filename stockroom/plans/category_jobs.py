"""Jobs over the category tree and the breadcrumbs products use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.rules import category_cell, category_code_list
from stockroom.operators.hierarchy import category_tree_issues, dedupe_categories
from stockroom.plans.context import CatalogData, as_date

SUBTREE_DAY = "2026-03-06"


def dedupe_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_categories(CatalogData(spark, data_dir).nodes)


def category_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breadcrumb path and depth of every category node."""
    return CatalogData(spark, data_dir).paths


def category_tree_issues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = CatalogData(spark, data_dir)
    return category_tree_issues(data.nodes, data.walk)


def _broken(code: F.Column, path: F.Column) -> F.Column:
    return path.isNull() | (code == "") | code.contains(" ")


def broken_categories_in_use_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolvable codes that feed rows list, per day, with the rows hitting each.

    Rows are first counted per (day, category cell) on the map side, so the
    codes of a cell are exploded once rather than once per row.
    """
    data = CatalogData(spark, data_dir)
    per_cell = data.rows.groupBy(
        "feed_day", category_cell(F.col("category"), F.col("categoryGallery")).alias("cell")
    ).agg(F.count(F.lit(1)).alias("n"))
    codes = per_cell.select("feed_day", "n", F.explode(F.array_distinct(category_code_list(F.col("cell")))).alias("code"))
    joined = codes.join(data.paths.select("code", "path"), "code", "left")
    return (
        joined.where(_broken(F.col("code"), F.col("path")))
        .groupBy("feed_day", "code")
        .agg(F.sum("n").cast("bigint").alias("rows"))
    )


def category_product_counts_job(spark: SparkSession, data_dir: str, day: str = SUBTREE_DAY) -> DataFrame:
    """Products per category node of one day, directly and in the node's subtree."""
    data = CatalogData(spark, data_dir)
    chosen = data.choices(as_date(day)).where(F.col("chosen").isNotNull())
    codes = chosen.select(
        "key",
        F.explode(
            F.array_distinct(category_code_list(category_cell(F.col("chosen.category"), F.col("chosen.categoryGallery"))))
        ).alias("code"),
    )
    direct = codes.groupBy("code").agg(F.count(F.lit(1)).alias("direct"))
    ancestors = data.walk.ancestors()
    subtree = (
        codes.join(ancestors, "code")
        .select("key", F.col("ancestor").alias("code"))
        .distinct()
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("subtree"))
    )
    nodes = data.paths.where(F.col("path").isNotNull()).select("code", "path")
    return nodes.join(direct, "code", "left").join(subtree, "code", "left").select(
        "code",
        "path",
        F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
        F.coalesce("subtree", F.lit(0)).cast("bigint").alias("subtree"),
    )


def breadcrumb_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per breadcrumb path and feed day."""
    records = CatalogData(spark, data_dir).records()
    return (
        records.select("feed_day", "key", F.explode(F.array_distinct("categories")).alias("path"))
        .groupBy("feed_day", "path")
        .agg(F.count(F.lit(1)).alias("products"))
    )


def unknown_breadcrumbs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored breadcrumbs that the current tree no longer produces."""
    data = CatalogData(spark, data_dir)
    known = data.paths.where(F.col("path").isNotNull()).select("path")
    crumbs = data.stored.select(F.explode(F.array_distinct("categories")).alias("path"))
    return crumbs.join(known, "path", "left_anti").groupBy("path").agg(F.count(F.lit(1)).alias("products"))


# DuckDB statements stating the same results over the raw tables, used to
# check the jobs above. They walk the tree one parent at a time with a
# recursive query, independently of the pointer doubling of the jobs.
DEDUPED_TREE_SQL = """
SELECT code, name, super_category FROM (
  SELECT coalesce(code, '') AS code, coalesce(name, '') AS name,
         coalesce(super_category, '') AS super_category,
         row_number() OVER (PARTITION BY coalesce(code, '')
                            ORDER BY coalesce(name, ''), coalesce(super_category, '')) AS rn
  FROM category_nodes) WHERE rn = 1
"""

CATEGORY_PATHS_SQL = f"""
WITH RECURSIVE tree AS ({DEDUPED_TREE_SQL}),
walk AS (
  SELECT code, super_category AS cur,
         CASE WHEN name <> '' THEN [name] ELSE []::VARCHAR[] END AS names,
         [code] AS visited,
         CASE WHEN super_category = '1' THEN 'done' WHEN super_category = code THEN 'cycle' ELSE 'go' END AS status
  FROM tree
  UNION ALL
  SELECT w.code, t.super_category,
         CASE WHEN t.code IS NULL THEN w.names
              WHEN t.name <> '' THEN list_prepend(t.name, w.names) ELSE w.names END,
         list_append(w.visited, coalesce(t.code, w.cur)),
         CASE WHEN t.code IS NULL THEN 'missing'
              WHEN t.super_category = '1' THEN 'done'
              WHEN list_contains(w.visited, t.super_category) OR t.super_category = t.code THEN 'cycle'
              ELSE 'go' END
  FROM walk w LEFT JOIN tree t ON t.code = w.cur
  WHERE w.status = 'go'
)
SELECT code,
       CASE WHEN status = 'done' THEN array_to_string(names, ' > ') END AS path,
       CASE WHEN status = 'done' THEN len(visited)::INTEGER END AS levels
FROM walk WHERE status <> 'go'
"""


def _cell_sql() -> str:
    from stockroom.plans.feed_jobs import CELL_SQL

    return CELL_SQL


BROKEN_CATEGORIES_IN_USE_SQL = f"""
WITH paths AS (SELECT * FROM ({CATEGORY_PATHS_SQL})),
r AS (SELECT feed_day, row_number() OVER () AS rid, {_cell_sql()} AS cell FROM product_rows),
codes AS (SELECT DISTINCT feed_day, rid, unnest(string_split(cell, ',')) AS code FROM r)
SELECT c.feed_day, c.code, count(*) AS rows FROM codes c LEFT JOIN paths p ON p.code = c.code
WHERE p.path IS NULL OR c.code = '' OR contains(c.code, ' ')
GROUP BY 1, 2
"""

UNKNOWN_BREADCRUMBS_SQL = f"""
WITH paths AS (SELECT * FROM ({CATEGORY_PATHS_SQL})),
s AS (SELECT row_number() OVER () AS sid, categories FROM catalog_snapshot),
crumbs AS (SELECT DISTINCT sid, unnest(categories) AS path FROM s)
SELECT path, count(*) AS products FROM crumbs
WHERE path NOT IN (SELECT path FROM paths WHERE path IS NOT NULL)
GROUP BY 1
"""

CATEGORY_TREE_ISSUES_SQL = f"""
WITH raw AS (SELECT coalesce(code, '') AS code, coalesce(name, '') AS name,
                    coalesce(super_category, '') AS super_category FROM category_nodes),
tree AS ({DEDUPED_TREE_SQL}),
paths AS (SELECT * FROM ({CATEGORY_PATHS_SQL})),
cyc AS (
  WITH RECURSIVE w AS (
    SELECT code AS start, super_category AS cur, 1 AS steps FROM tree
    UNION ALL
    SELECT w.start, t.super_category, w.steps + 1 FROM w JOIN tree t ON t.code = w.cur
    WHERE w.cur <> w.start AND w.steps <= (SELECT count(*) FROM tree))
  SELECT DISTINCT start AS code FROM w WHERE cur = start)
SELECT code, issue FROM (
  SELECT code, 'conflicting_rows' AS issue FROM raw GROUP BY code HAVING count(DISTINCT (name, super_category)) > 1
  UNION SELECT code, 'repeated_row' FROM raw GROUP BY code, name, super_category HAVING count(*) > 1
  UNION SELECT code, 'missing_parent' FROM tree
        WHERE super_category <> '1' AND super_category NOT IN (SELECT code FROM tree)
  UNION SELECT code, 'in_cycle' FROM cyc
  UNION SELECT code, 'unresolvable' FROM paths WHERE path IS NULL)
WHERE code <> '1'
"""


def category_product_counts_sql(paths_sql: str, day: str = SUBTREE_DAY) -> str:
    from stockroom.plans.feed_jobs import records_sql

    return f"""
WITH RECURSIVE tree AS ({DEDUPED_TREE_SQL}),
paths AS (SELECT * FROM ({paths_sql})),
records AS (SELECT * FROM ({records_sql(paths_sql)}) WHERE feed_day = DATE '{day}'),
listed AS (SELECT DISTINCT key, unnest(string_split(cell, ',')) AS code FROM records),
up AS (
  SELECT key, code AS node FROM listed
  UNION
  SELECT up.key, t.super_category FROM up JOIN tree t ON t.code = up.node WHERE t.super_category <> '1'),
direct AS (SELECT code, count(DISTINCT key) AS n FROM listed GROUP BY code),
sub AS (SELECT node AS code, count(DISTINCT key) AS n FROM up GROUP BY node)
SELECT p.code, p.path, coalesce(d.n, 0) AS direct, coalesce(s.n, 0) AS subtree
FROM paths p LEFT JOIN direct d ON d.code = p.code LEFT JOIN sub s ON s.code = p.code
WHERE p.path IS NOT NULL
"""


def _key_sql() -> str:
    from stockroom.plans.feed_jobs import KEY_SQL

    return KEY_SQL.format(c="productCode")
