"""Exact similarity join of word sets.

Two sets are similar when the number of their common words, divided by the
number of words that at least one has, reaches a threshold. Every set's words
are put in one order, rarest first. Sets that must have n words in common to
be similar share their first d common words, for any d up to n, among the
first few words of each. So sets are only compared when they have d of those
words in common. One word would do, but where titles are made of few different
words it would bring most of them together; d is as large as the number of
choices of d words allows. Equal sets are compared once for all products that
have them.

How many words two sets must share depends on both sizes. Sizes are therefore
dealt into bands so wide that similar sets are in the same or neighbouring
ones, and d is fixed for each two bands.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.sources.workspace import stored

#: Choices of words by which a set is looked up in one band, unless single words are more.
CHOICES = 40


def _band(size: int, threshold: float) -> int:
    return math.floor(math.log(size) / -math.log(0.98 * threshold))  # 2 % wider than needed, against rounding


@cache
def _sizes(band: int, threshold: float) -> range:
    """The set sizes of a band."""
    first = max(1, math.floor((0.98 * threshold) ** -band) - 1)
    while _band(first, threshold) < band:
        first += 1
    end = first
    while _band(end, threshold) == band:
        end += 1
    return range(first, end)


def _spare(size: int, band: int, threshold: float) -> int | None:
    """How many words of a set may be missing in a similar set of a band; None if no size there is similar."""
    sizes = _sizes(band, threshold)
    smallest = max(sizes.start, math.ceil(threshold * size - 1e-9))
    if smallest >= sizes.stop or size < threshold * smallest - 1e-9:
        return None
    return size - math.ceil(threshold / (1 + threshold) * (size + smallest) - 1e-9)


@cache
def _depth(low: int, high: int, threshold: float) -> int:
    """How many common words bring sets of two bands together."""
    spares = [(size, _spare(size, other, threshold)) for own, other in ((low, high), (high, low)) for size in _sizes(own, threshold)]
    depth = min((size - spare for size, spare in spares if spare is not None), default=1)
    most = max((spare for _, spare in spares if spare is not None), default=0)
    while depth > 1 and math.comb(most + depth, depth) > CHOICES:
        depth -= 1
    return depth


def lookups(size: int, threshold: float) -> list[tuple[int, int, list[int]]]:
    """Own band, other band and places of the chosen words, for all choices by which a set of a size is looked up."""
    own, found = _band(size, threshold), []
    for other in range(max(0, own - 1), own + 2):
        spare = _spare(size, other, threshold)
        if spare is not None:
            depth = _depth(min(own, other), max(own, other), threshold)
            found += [(own, other, list(places)) for places in combinations(range(spare + depth), depth)]
    return found


def meetings(sets: DataFrame, threshold: float) -> DataFrame:
    """Rows a and b of different sets that have enough of their rarest words in common to be compared."""
    each = sets.select("id", F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.count("*").alias("count"))
    ordered = each.join(counts, "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("count", "word")))["word"].alias("words"))
    ordered = stored(ordered.select("id", "words", F.size("words").alias("size")), "word-sets")
    of_size = F.udf(lambda size: lookups(size, threshold), "array<struct<own: int, other: int, places: array<int>>>")
    choices = ordered.select("size").distinct().select("size", F.inline(of_size("size")))
    chosen = F.transform("places", lambda place: F.get("words", place))
    bands = F.least("own", "other"), F.greatest("own", "other")
    met = ordered.join(F.broadcast(choices), "size").select(
        "id", "words", "size", "own", "other", F.size("places").alias("depth"), F.xxhash64(*bands, chosen).alias("met_at")
    )
    a, b = met.where("own <= other").alias("a"), met.where("own >= other").alias("b")
    return a.join(b, (F.col("a.met_at") == F.col("b.met_at")) & ((F.col("a.own") < F.col("b.own")) | (F.col("a.id") < F.col("b.id"))))


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (first, second, similarity) of the different sets (id, words), each pair once.

    ``words`` has no repeats, and no two rows have the same words.
    """
    common = F.array_intersect("a.words", "b.words")
    compared = meetings(sets, threshold).select(
        F.col("a.id").alias("first"),
        F.col("b.id").alias("second"),
        (F.size(common) / (F.col("a.size") + F.col("b.size") - F.size(common))).alias("similarity"),
        # sets may meet at several choices of words; the one of their first common words counts
        (F.xxhash64("a.own", "b.own", F.slice(common, F.lit(1), F.col("a.depth"))) == F.col("a.met_at")).alias("at_first_common"),
    )
    return compared.where("at_first_common").where(F.col("similarity") >= threshold).drop("at_first_common")


def similar_members(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (first_key, second_key, similarity) of the rows (key, words) with similar sets, equal ones included.

    Keys are not repeated. Rows without words are similar to none.
    """
    rows = members.where(F.size("words") > 0).select("key", F.array_sort(F.array_distinct("words")).alias("words"))
    rows = stored(rows, "word-set-members")
    sets = rows.groupBy("words").agg(F.min("key").alias("id"), F.count("*").alias("rows"))
    of_set = rows.join(sets, "words").select("key", "id")
    equal = sets.where("rows > 1").select(F.col("id").alias("first"), F.col("id").alias("second"), F.lit(1.0).alias("similarity"))
    pairs = similar_sets(sets.select("id", "words"), threshold).unionByName(equal)
    one = of_set.select(F.col("id").alias("first"), F.col("key").alias("one"))
    two = of_set.select(F.col("id").alias("second"), F.col("key").alias("two"))
    found = pairs.join(one, "first").join(two, "second").where("first <> second or one < two")
    return found.select(F.least("one", "two").alias("first_key"), F.greatest("one", "two").alias("second_key"), "similarity")
