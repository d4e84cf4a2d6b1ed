"""Golden cases for the field rules, on small rows built here (odd ones included)."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockroom.functions.rules import (
    category_cell,
    category_code_list,
    decimal_text,
    is_bad_decimal,
    merge_key,
    size_parts,
)
from stockroom.operators.hierarchy import (
    category_tree_issues,
    dedupe_categories,
    resolve_category_cells,
    walk_categories,
)


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_merge_key(spark):
    cases = {
        "007": 7, "7": 7, " 7": 7, "+7": 7, "-7": -7, "": None, "SKU-12": None, "12.0": None, "12\n": None, "12\r\n": None,
        "1 2": None, "12345678901234567890": None, "9223372036854775807": 9223372036854775807, None: None,
    }
    df = one_column(spark, list(cases)).select("v", merge_key(F.col("v")).alias("k"))
    assert {r.v: r.k for r in df.collect()} == cases


def test_decimal_text(spark):
    cases = {
        "49.999": (49.999, False), "-5.00": (-5.0, False), "": (None, False), "n/a": (None, True),
        "$12.00": (None, True), "1,234.00": (None, True), " 5": (None, True), "5.": (5.0, False), ".5": (0.5, False),
        "12.5\n": (None, True),
    }
    df = one_column(spark, list(cases)).select(
        "v", decimal_text(F.col("v")).alias("d"), is_bad_decimal(F.col("v")).alias("bad")
    )
    assert {r.v: (r.d, r.bad) for r in df.collect()} == cases


def test_sizes(spark):
    cases = {
        "": ([], False), "One Size": ([], False), "1:S,2:One Size": ([], False), "1:S,2:M": (["S", "M"], False),
        "1:S,2:S": (["S", "S"], False), "1:S:x": (["S"], False), "1: S": ([" S"], False), "1:": ([""], False),
        "one size": ([], True), "1:S,M": ([], True), "1:S,": ([], True), None: ([], False),
    }
    labels, malformed = size_parts(F.col("v"))
    df = one_column(spark, list(cases)).select("v", labels.alias("l"), malformed.alias("m"))
    assert {r.v: (r.l, r.m) for r in df.collect()} == cases


def test_category_codes(spark):
    rows = [("20,12,20", ""), ("12, 20", ""), ("12,", ""), ("", ""), ("", "20"), (None, "30")]
    df = spark.createDataFrame(rows, "category string, categoryGallery string")
    codes = df.select(category_code_list(category_cell(F.col("category"), F.col("categoryGallery"))).alias("c"))
    assert [r.c for r in codes.collect()] == [["20", "12", "20"], ["12", " 20"], ["12", ""], [""], ["20"], ["30"]]


GOLDEN_TREE = [
    ("1", "Root", ""),
    ("10", "Women", "1"),
    ("11", "", "10"),
    ("12", "Boots", "11"),
    ("20", "Sale", "1"),
    ("30", "", "1"),
    ("40", "Orphan", "99"),
    ("50", "LoopA", "51"),
    ("51", "LoopB", "50"),
    ("52", "Under loop", "50"),
    ("60", "Self", "60"),
    ("01005", "Zero", "1"),
    ("1005", "Plain", "1"),
    ("12", "Boots", "11"),
    ("70", "B", "1"),
    ("70", "A", "20"),
]


def tree(spark):
    return spark.createDataFrame(GOLDEN_TREE, "code string, name string, super_category string")


def test_category_paths(spark):
    walk = walk_categories(dedupe_categories(tree(spark)))
    paths = {r.code: (r.path, r.levels) for r in walk.paths().collect()}
    assert paths == {
        "1": (None, None),
        "10": ("Women", 1),
        "11": ("Women", 2),
        "12": ("Women > Boots", 3),
        "20": ("Sale", 1),
        "30": ("", 1),
        "40": (None, None),
        "50": (None, None),
        "51": (None, None),
        "52": (None, None),
        "60": (None, None),
        "01005": ("Zero", 1),
        "1005": ("Plain", 1),
        "70": ("Sale > A", 2),
    }


def test_deep_chain_resolves(spark):
    rows = [("c0", "n0", "1")] + [(f"c{i}", f"n{i}", f"c{i - 1}") for i in range(1, 60)]
    walk = walk_categories(dedupe_categories(spark.createDataFrame(rows, "code string, name string, super_category string")))
    got = {r.code: (r.path, r.levels) for r in walk.paths().collect()}
    assert got["c59"] == (" > ".join(f"n{i}" for i in range(60)), 60)


def test_tree_issues(spark):
    issues = {(r.code, r.issue) for r in category_tree_issues(tree(spark)).collect()}
    assert issues == {
        ("12", "repeated_row"),
        ("70", "conflicting_rows"),
        ("40", "missing_parent"),
        ("40", "unresolvable"),
        ("50", "in_cycle"),
        ("51", "in_cycle"),
        ("50", "unresolvable"),
        ("51", "unresolvable"),
        ("52", "unresolvable"),
        ("60", "in_cycle"),
        ("60", "unresolvable"),
    }


def test_product_categories(spark):
    walk = walk_categories(dedupe_categories(tree(spark)))
    cells = one_column(spark, ["12", "20,12,20", "30", "12, 20", "12,", "50", "", "1"], "cell")
    got = {r.cell: r.categories for r in resolve_category_cells(cells, walk.paths()).collect()}
    assert got == {
        "12": ["Women > Boots"],
        "20,12,20": ["Sale", "Women > Boots", "Sale"],
        "30": [""],
        "12, 20": None,
        "12,": None,
        "50": None,
        "": None,
        "1": None,
    }
