"""Unicode case folding for clean-up reports.

Spark's lower() and upper() apply case mapping, not full Unicode case folding
('ẞ' stays 'ß'). Folding is therefore a vectorised pandas UDF. Callers apply
it to distinct values after a map-side aggregation, so Python sees each
distinct text once per partition rather than once per row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def fold_trimmed(values: pd.Series) -> pd.Series:
    """Leading and trailing white space removed, then full case folding."""
    return values.map(lambda v: None if v is None else v.strip().casefold())


@pandas_udf(StringType())
def fold_spacing(values: pd.Series) -> pd.Series:
    """White space runs made one space, ends trimmed, then full case folding."""
    return values.map(lambda v: None if v is None else " ".join(v.split()).casefold())


def folded(c: Column) -> Column:
    return fold_trimmed(c)


def folded_title(c: Column) -> Column:
    return fold_spacing(c)


@pandas_udf(StringType())
def fold_case(values: pd.Series) -> pd.Series:
    """Full case folding, white space unchanged."""
    return values.map(lambda v: None if v is None else v.casefold())


def folded_words(text: Column) -> Column:
    """The longest runs of letters, marks and numbers of case-folded text, in order; repeats stay."""
    return F.regexp_extract_all(fold_case(text), F.lit(r"([\p{L}\p{M}\p{N}]+)"), 1)
