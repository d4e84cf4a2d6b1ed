"""Column expressions for the field rules of a feed row.

Every feed cell is text as delivered: a blank cell is '' and a missing cell
(null) counts as ''. The helpers here are pure Column expressions, so they
stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.schema import ATTRIBUTE_TYPE, FEED_COLUMNS, IMAGE_TYPE

# Optional sign then digits: the text of an integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, digits with at most one '.', at least one digit.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Keys of indexable attributes must match this pattern downstream.
INDEXABLE_KEY_PATTERN = r"^[a-zA-Z0-9][a-zA-Z0-9_]*\z"

CURRENCY = "USD"
IMAGE_SIZE = 800
TOP_LEVEL_PARENT = "1"
BREADCRUMB_SEPARATOR = " > "
ONE_SIZE = "One Size"


@dataclass(frozen=True)
class MappingConfig:
    """Which feed columns become tags, attributes and materials.

    The defaults are the shipped configuration of the catalog loader. Columns
    beyond the feed's own may be named too. ``tie_order`` says in which order
    they choose between records that are equal in every feed column; those it
    leaves out follow in the order of their use.
    """

    tags: tuple[str, ...] = ("prod_categ",)
    attribute_keys: tuple[str, ...] = (
        "sap_silhouette",
        "sap_upper",
        "sap_heelType",
        "sap_toeShape",
        "silhouette",
        "materialUpper",
        "materialMain",
    )
    indexable: frozenset[str] = field(default_factory=lambda: frozenset({"sap_silhouette", "sap_upper"}))
    searchable: frozenset[str] = field(default_factory=lambda: frozenset({"sap_upper"}))
    materials: tuple[str, ...] = ("materialMain",)
    tie_order: tuple[str, ...] = ()

    @property
    def profiled_columns(self) -> list[str]:
        """Tag, attribute and material columns, each once, tags first."""
        seen: list[str] = []
        for name in (*self.tags, *self.attribute_keys, *self.materials):
            if name not in seen:
                seen.append(name)
        return seen

    @property
    def extra_columns(self) -> list[str]:
        """The configured columns that the feed itself does not have, each once."""
        return [c for c in dict.fromkeys((*self.tie_order, *self.profiled_columns)) if c not in FEED_COLUMNS]


DEFAULT_CONFIG = MappingConfig()


def cell(name: str | Column) -> Column:
    """A feed cell with null read as ''."""
    c = F.col(name) if isinstance(name, str) else name
    return F.coalesce(c, F.lit(""))


def integer_text(c: Column) -> Column:
    """Integer value of text: spaces trimmed, optional sign, digits, 64-bit; else null."""
    t = F.trim(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def decimal_text(c: Column) -> Column:
    """Decimal value of text with nothing around it; '' and other text give null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_bad_decimal(c: Column) -> Column:
    """True when a non-blank cell is not a decimal number."""
    return (c != "") & ~c.rlike(DECIMAL_PATTERN)


def merge_key(code: Column) -> Column:
    """The integer merge key of a product code ('007', '7' and ' 7' give 7)."""
    return integer_text(cell(code))


def size_parts(sizes: Column) -> tuple[Column, Column]:
    """(labels, malformed) of a sizes cell.

    '' or any cell containing 'One Size' has no labels. Otherwise the cell is
    split on ','; a piece without ':' makes the whole cell malformed (no
    labels); else each label is the second ':'-separated part, untrimmed.
    """
    s = cell(sizes)
    pieces = F.split(s, ",", -1)
    no_sizes = (s == "") | s.contains(ONE_SIZE)
    malformed = ~no_sizes & F.exists(pieces, lambda p: ~p.contains(":"))
    labels = F.when(no_sizes | malformed, F.array().cast("array<string>")).otherwise(
        F.transform(pieces, lambda p: F.get(F.split(p, ":", -1), 1))
    )
    return labels, malformed


def category_cell(category: Column, gallery: Column) -> Column:
    """The category list text of a row, falling back to the gallery when blank."""
    c = cell(category)
    return F.when(c == "", cell(gallery)).otherwise(c)


def category_code_list(cell_text: Column) -> Column:
    """Codes of a category cell in listed order, untrimmed, empties kept."""
    return F.split(cell_text, ",", -1)


def non_blank_list(columns: list[str]) -> Column:
    """Cells of the given columns that are not '', in column order."""
    if not columns:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(cell(c) != "", cell(c)) for c in columns]))


def attribute_list(config: MappingConfig = DEFAULT_CONFIG) -> Column:
    """Key/value entries for the configured attribute columns whose cell is not ''."""
    if not config.attribute_keys:
        return F.array().cast(f"array<{ATTRIBUTE_TYPE}>")
    entries = []
    for key in config.attribute_keys:
        value = F.struct(
            F.array(cell(key)).alias("text"),
            F.array().cast("array<double>").alias("numbers"),
            F.lit(key in config.searchable).alias("searchable"),
            F.lit(key in config.indexable).alias("indexable"),
        )
        entries.append(F.when(cell(key) != "", F.struct(F.lit(key).alias("key"), value.alias("value"))))
    return F.array_compact(F.array(*entries)).cast(f"array<{ATTRIBUTE_TYPE}>")


def price_info(sale: Column, listed: Column) -> Column:
    """The price record: currency, sale and list price read as numbers, three nulls."""
    return F.struct(
        F.lit(CURRENCY).alias("currencyCode"),
        decimal_text(cell(sale)).alias("price"),
        decimal_text(cell(listed)).alias("originalPrice"),
        F.lit(None).cast("double").alias("cost"),
        F.lit(None).cast("string").alias("priceEffectiveTime"),
        F.lit(None).cast("string").alias("priceExpireTime"),
    )


def stock_status(quantity: Column) -> Column:
    """IN_STOCK above zero, OUT_OF_STOCK at or below, null without a quantity."""
    return F.when(quantity > 0, F.lit("IN_STOCK")).when(quantity <= 0, F.lit("OUT_OF_STOCK"))


def image_list(uri: Column) -> Column:
    """Always one square image, even for a blank address."""
    return F.array(
        F.struct(
            cell(uri).alias("uri"),
            F.lit(IMAGE_SIZE).cast("bigint").alias("height"),
            F.lit(IMAGE_SIZE).cast("bigint").alias("width"),
        )
    ).cast(f"array<{IMAGE_TYPE}>")


def department(categories: Column) -> Column:
    """Text before the first ' > ' of the first breadcrumb; null without breadcrumbs."""
    first = F.get(categories, 0)
    return F.substring_index(first, BREADCRUMB_SEPARATOR, 1)
