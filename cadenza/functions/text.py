"""Text functions.

Title-casing and concatenation stay JVM-side. Unicode normalisation has no Spark
built-in, so it runs as an Arrow-batched pandas UDF; it is a per-value helper
inside an otherwise declarative plan.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def title_case(col: str | Column) -> Column:
    """First character of each space-separated word upper-cased, the rest lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(c)


def full_name(first: str | Column, last: str | Column) -> Column:
    """first + ' ' + last as stored; NULL if either part is NULL."""
    f = F.col(first) if isinstance(first, str) else first
    l_ = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), l_)


def _make_fold_udf():
    # Defined inside a function so that the Python workers receive the code
    # itself and need nothing but the standard library and pandas.
    def fold(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda v: ud.normalize("NFC", v).lower().strip(), na_action="ignore")

    return F.pandas_udf(fold, T.StringType())


_FOLD_UDF = None


def fold_text(col: str | Column) -> Column:
    """Unicode NFC, lower-cased, surrounding white space removed; NULL stays NULL."""
    global _FOLD_UDF
    if _FOLD_UDF is None:
        _FOLD_UDF = _make_fold_udf()
    c = F.col(col) if isinstance(col, str) else col
    return _FOLD_UDF(c)
