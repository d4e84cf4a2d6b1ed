"""Category tree: one row per node, breadcrumb paths, tree defects and lookups.

Breadcrumbs are resolved by *pointer doubling* over the parent links: every
round joins each unfinished walk with the walk state of the node it has
reached, so a walk of depth d finishes in about log2(d) equi-joins instead of
d. Each round's state is written to the shared checkpoint folder and read
back, which keeps the plan small and lets a lost executor recompute only one
round.

Every walk carries the codes it visited. A walk whose next node is already
among them has come back to a node it passed: it is cyclic and gets no path,
and it is found in the same number of rounds as a finished walk. A node lies
*on* a cycle exactly when its own cyclic walk returns to it, which tells
``in_cycle`` apart from nodes that merely hang below a cycle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.rules import BREADCRUMB_SEPARATOR, TOP_LEVEL_PARENT, category_code_list
from stockroom.sources.feeds import scan_categories
from stockroom.sources.workspace import run_folder

DONE, ACTIVE, MISSING, CYCLE = "done", "active", "missing", "cycle"


def dedupe_categories(nodes: DataFrame) -> DataFrame:
    """One row per code (exact text): the smallest (name, super_category) wins."""
    n = scan_categories(nodes)
    best = F.min(F.struct("name", "super_category")).alias("best")
    return n.groupBy("code").agg(best).select("code", "best.name", "best.super_category")


@dataclass
class CategoryWalk:
    """Result of walking every node of a de-duplicated tree up to the top.

    ``state`` has one row per code: ``names`` (non-blank names from the node
    upward), ``visited`` (codes from the node upward), ``steps`` (nodes
    visited), ``nxt`` (code reached when the walk stopped) and ``status``
    (done, missing or cycle).
    """

    tree: DataFrame
    state: DataFrame

    def paths(self) -> DataFrame:
        done = F.col("status") == DONE
        return self.state.select(
            "code",
            F.when(done, F.array_join(F.reverse("names"), BREADCRUMB_SEPARATOR)).alias("path"),
            F.when(done, F.col("steps")).cast("int").alias("levels"),
        )

    def cycle_nodes(self) -> DataFrame:
        """Codes lying on a parent cycle: their own walk comes back to them."""
        returns = F.array_contains(F.slice("visited", 2, F.greatest(F.size("visited"), F.lit(1))), F.col("code"))
        on_cycle = (F.col("status") == CYCLE) & (returns | (F.col("nxt") == F.col("code")))
        return self.state.where(on_cycle).select("code")

    def ancestors(self) -> DataFrame:
        """(code, ancestor) for every resolvable node, the node itself included."""
        return self.state.where(F.col("status") == DONE).select(
            "code", F.explode(F.array_distinct("visited")).alias("ancestor")
        )


def walk_categories(tree: DataFrame, top_level: str = TOP_LEVEL_PARENT) -> CategoryWalk:
    """Walk every node of a de-duplicated tree to its top-level ancestor."""
    spark = tree.sparkSession
    folder = run_folder(spark, "category-walk")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def saved(df: DataFrame, name: str) -> tuple[DataFrame, bool]:
        """Write one round partitioned by status; report whether any walk is still active."""
        path = f"{folder}/{name}"
        df.write.partitionBy("status").parquet(path)
        active = jvm.org.apache.hadoop.fs.Path(f"{path}/status={ACTIVE}")
        return spark.read.parquet(path), bool(active.getFileSystem(conf).exists(active))

    def looped(status: Column, visited: Column, nxt: Column) -> Column:
        return F.when((status == ACTIVE) & F.array_contains(visited, nxt), F.lit(CYCLE)).otherwise(status)

    top = F.col("super_category") == top_level
    first = tree.select(
        "code",
        F.when(F.col("name") != "", F.array("name")).otherwise(F.array().cast("array<string>")).alias("names"),
        F.array("code").alias("visited"),
        F.lit(1).cast("bigint").alias("steps"),
        F.when(~top, F.col("super_category")).alias("nxt"),
        F.when(top, F.lit(DONE)).otherwise(F.lit(ACTIVE)).alias("status"),
    )
    state, active = saved(first.withColumn("status", looped(F.col("status"), F.col("visited"), F.col("nxt"))), "round-0")
    rounds = 0
    while active:
        rounds += 1
        s = state.where(F.col("status") == ACTIVE).alias("s")
        t = state.alias("t")
        found = F.col("t.code").isNotNull()
        visited = F.when(found, F.concat("s.visited", "t.visited")).otherwise(F.col("s.visited"))
        nxt = F.when(found, F.col("t.nxt")).otherwise(F.col("s.nxt"))
        status = F.when(found, F.col("t.status")).otherwise(F.lit(MISSING))
        stepped = s.join(t, F.col("s.nxt") == F.col("t.code"), "left").select(
            F.col("s.code").alias("code"),
            F.when(found, F.concat("s.names", "t.names")).otherwise(F.col("s.names")).alias("names"),
            visited.alias("visited"),
            F.when(found, F.col("s.steps") + F.col("t.steps")).otherwise(F.col("s.steps")).alias("steps"),
            nxt.alias("nxt"),
            looped(status, visited, nxt).alias("status"),
        )
        state, active = saved(state.where(F.col("status") != ACTIVE).unionByName(stepped), f"round-{rounds}")
    return CategoryWalk(tree, state)


def category_paths(nodes: DataFrame) -> DataFrame:
    """Breadcrumb path and depth of every node; null when the walk breaks."""
    return walk_categories(dedupe_categories(nodes)).paths()


def resolve_category_cells(cells: DataFrame, paths: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Resolve distinct category cells into breadcrumb lists.

    ``cells`` has one column ``cell``. Each cell is split into codes, every
    code is looked up by exact text, and the breadcrumbs are put back in
    listed order. A cell resolves only when every code has a path; '' codes
    and codes with spaces never resolve. Working on distinct cells keeps the
    wide product rows out of the regrouping. Columns named in ``by`` tell
    several trees apart; both tables have them.
    """
    exploded = cells.select(*by, "cell", F.posexplode(category_code_list(F.col("cell"))).alias("pos", "code"))
    joined = exploded.join(paths.select(*by, "code", "path"), [*by, "code"], "left")
    piece_ok = F.col("path").isNotNull() & (F.col("code") != "") & ~F.col("code").contains(" ")
    grouped = joined.groupBy(*by, "cell").agg(
        F.sort_array(F.collect_list(F.struct("pos", "path"))).alias("items"),
        F.bool_and(piece_ok).alias("resolved"),
    )
    return grouped.select(
        *by,
        "cell",
        F.when(F.col("resolved"), F.transform("items", lambda x: x["path"])).alias("categories"),
    )


def walk_daily_trees(trees: DataFrame) -> DataFrame:
    """(feed_day, code, visited, path) of every node of each day's tree, all trees walked at once.

    ``trees`` has one row per feed_day and code. ``visited`` holds the codes
    from the node upward; ``path`` is null when the walk breaks off or cycles.
    """

    def dated(code: str) -> Column:
        return F.concat_ws("/", F.date_format("feed_day", "yyyy-MM-dd"), code)

    parent = F.when(F.col("super_category") == TOP_LEVEL_PARENT, F.lit(TOP_LEVEL_PARENT)).otherwise(dated("super_category"))
    walk = walk_categories(trees.select(dated("code").alias("code"), "name", parent.alias("super_category")))
    undated = len("yyyy-MM-dd/") + 1
    found = walk.paths().join(walk.state.select("code", "visited"), "code")
    return found.select(
        F.to_date(F.substring("code", 1, undated - 2)).alias("feed_day"),
        F.expr(f"substring(code, {undated})").alias("code"),
        F.expr(f"transform(visited, v -> substring(v, {undated}))").alias("visited"),
        "path",
    )


def category_tree_issues(nodes: DataFrame, walk: CategoryWalk | None = None) -> DataFrame:
    """Every defect of the delivered tree, one row per (code, issue); root '1' exempt."""
    raw = scan_categories(nodes)
    walk = walk or walk_categories(dedupe_categories(nodes))
    per_code = raw.groupBy("code").agg(
        F.count_distinct("name", "super_category").alias("variants"),
    )
    conflicting = per_code.where(F.col("variants") > 1).select("code", F.lit("conflicting_rows").alias("issue"))
    repeated = (
        raw.groupBy("code", "name", "super_category")
        .count()
        .where(F.col("count") > 1)
        .select("code", F.lit("repeated_row").alias("issue"))
        .distinct()
    )
    tree = walk.tree
    codes = tree.select(F.col("code").alias("parent_code"))
    missing = (
        tree.join(codes, tree["super_category"] == codes["parent_code"], "left_anti")
        .where(F.col("super_category") != TOP_LEVEL_PARENT)
        .select("code", F.lit("missing_parent").alias("issue"))
    )
    in_cycle = walk.cycle_nodes().select("code", F.lit("in_cycle").alias("issue"))
    unresolvable = walk.paths().where(F.col("path").isNull()).select("code", F.lit("unresolvable").alias("issue"))
    issues = conflicting.unionByName(repeated).unionByName(missing).unionByName(in_cycle).unionByName(unresolvable)
    return issues.where(F.col("code") != TOP_LEVEL_PARENT)
