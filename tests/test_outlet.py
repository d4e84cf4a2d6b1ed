"""Jobs over daily category trees, against DuckDB refreshes of single days and a plain walk of each tree."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pandas as pd
import pytest
from stockroom.plans import outlet_jobs
from stockroom.plans.category_jobs import CATEGORY_PATHS_SQL
from stockroom.plans.refresh_jobs import refresh_catalog_sql
from tests.helpers import assert_same_rows, normalize, spark_rows

DAYS = [dt.date(2026, 4, d) for d in range(1, 5)]


class Outlet:
    """The outlet's tables, refreshed one day at a time by SQL."""

    def __init__(self, folder):
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone='UTC'")
        for name in ("rows", "nodes", "catalog"):
            self.con.execute(f"CREATE TABLE outlet_{name} AS FROM read_parquet('{folder}/outlet_{name}.parquet')")

    def refresh(self, day, stored, into):
        self.con.execute(f"CREATE OR REPLACE VIEW product_rows AS FROM outlet_rows WHERE feed_day = '{day}'")
        self.con.execute(f"CREATE OR REPLACE VIEW category_nodes AS SELECT code, name, super_category FROM outlet_nodes WHERE feed_day = '{day}'")
        self.con.execute(f"CREATE OR REPLACE VIEW catalog_snapshot AS {stored}")
        self.con.execute(f"CREATE OR REPLACE TABLE {into} AS {refresh_catalog_sql(CATEGORY_PATHS_SQL, day=str(day))}")

    def breadcrumbs(self, day):
        """Breadcrumbs by key of the records that one day's rows give."""
        self.refresh(day, "FROM outlet_catalog WHERE false", "one_day")
        return {int(i): c for i, c in self.con.execute("SELECT id, categories FROM one_day").fetchall()}

    def cells(self, day):
        """The category cells that each key's rows have on a day."""
        found = defaultdict(set)
        sql = f"SELECT productCode, category, categoryGallery FROM outlet_rows WHERE feed_day = '{day}'"
        for code, category, gallery in self.con.execute(sql).fetchall():
            if code.isdigit() and int(code) < 2**63:
                found[int(code)].add(category or gallery)
        return found

    def tree(self, day):
        best = {}
        for code, *node in self.con.execute(f"SELECT code, name, super_category FROM outlet_nodes WHERE feed_day = '{day}'").fetchall():
            best[code] = min(best.get(code, node), node)
        return best


@pytest.fixture(scope="module")
def outlet(sf001):
    return Outlet(sf001)


def visited(tree, code):
    """Codes from a node upward, and its breadcrumb when the walk reaches the top."""
    codes = []
    while code in tree and code not in codes:
        codes.append(code)
        code = tree[code][1]
        if code == "1":
            return codes, " > ".join(tree[c][0] for c in reversed(codes) if tree[c][0])
    return codes, None


def test_moves_between_days(spark, sf001, outlet):
    found = {(r.feed_day, r.key): r for r in outlet_jobs.category_moves_job(spark, sf001).collect()}
    kept, cells = {d: outlet.breadcrumbs(d) for d in DAYS}, {d: outlet.cells(d) for d in DAYS}
    expected = {
        (new, key): (kept[old][key], kept[new][key])
        for old, new in zip(DAYS, DAYS[1:])
        for key in kept[old].keys() & kept[new].keys()
        if kept[old][key] != kept[new][key]
    }
    assert {k: (r.old_categories, r.new_categories) for k, r in found.items()} == expected
    causes = Counter()
    for (day, key), row in found.items():
        old, new = cells[day - dt.timedelta(days=1)][key], cells[day][key]
        if len(old) == len(new) == 1:
            assert row.cause == ("tree" if old == new else "codes")
            causes[row.cause] += 1
    assert len(causes) == 2


def test_edits_of_the_tree_and_the_products_below(spark, sf001, outlet):
    expected = Counter()
    for before, day in zip(DAYS, DAYS[1:]):
        old, new, listed = outlet.tree(before), outlet.tree(day), outlet.cells(day)

        def below(code, tree):
            walks = {c: visited(tree, c)[0] for c in tree}
            return sum(any(code in walks.get(c, ()) for cell in cells for c in cell.split(",")) for cells in listed.values())

        for code in old.keys() | new.keys():
            if code not in old:
                expected[day.isoformat(), code, "added", None, new[code][0], below(code, new)] += 1
            elif code not in new:
                expected[day.isoformat(), code, "removed", old[code][0], None, below(code, old)] += 1
            else:
                for edit, a, b in zip(("renamed", "moved"), old[code], new[code]):
                    if a != b:
                        expected[day.isoformat(), code, edit, a, b, below(code, new)] += 1
    assert_same_rows(spark_rows(outlet_jobs.tree_edit_impact_job(spark, sf001)), expected)


def test_repaired_breadcrumbs(spark, sf001, outlet):
    found = {int(r.id): (r.stored_categories, r.repaired) for r in outlet_jobs.stale_breadcrumb_repair_job(spark, sf001).collect()}
    tree = outlet.tree(DAYS[-1])
    last = {key: day for day in DAYS for key in outlet.breadcrumbs(day)}
    cells = {day: outlet.cells(day) for day in DAYS}
    stored = defaultdict(list)
    for i, categories in outlet.con.execute("SELECT id, categories FROM outlet_catalog").fetchall():
        if i.isdigit():
            stored[int(i)].append(categories)
    checked = 0
    for key, lists in stored.items():
        listed = cells[last[key]][key] if key in last else set()
        if key not in last:
            assert key not in found
        elif len(lists) == len(listed) == 1:
            paths = [visited(tree, c)[1] for c in next(iter(listed)).split(",")]
            repaired = None if None in paths else paths
            assert found.get(key) == (None if repaired == lists[0] else (lists[0], repaired))
            checked += key in found
    assert checked > 100


@pytest.mark.parametrize("undone", [DAYS[1], DAYS[3]])
def test_catalog_without_one_day(spark, sf001, outlet, undone):
    stored = "FROM outlet_catalog"
    for day in DAYS:
        if day != undone:
            outlet.refresh(day, stored, f"after_{day.day}")
            stored = f"FROM after_{day.day}"
    expected = Counter(tuple(normalize(v) for v in row) for row in outlet.con.execute(stored).fetchall())
    assert_same_rows(spark_rows(outlet_jobs.undo_feed_day_job(spark, sf001, undone)), expected)
