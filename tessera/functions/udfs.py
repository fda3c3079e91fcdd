"""User functions: a scalar Python UDF, a column function configured by an argument
and its vectorised pandas form.

Built-in column expressions stay the preferred path (they run inside
whole-stage code generation); these exist for logic that has no built-in form.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scalar_udf(fn: Callable, return_type: T.DataType | str) -> Callable[..., Column]:
    """A row-at-a-time Python UDF with a declared return type (null in, null out)."""
    def safe(*args):
        return None if any(a is None for a in args) else fn(*args)

    return F.udf(safe, return_type)


def combine(how: str) -> Callable[[Column, Column], Column]:
    """A column function fixed by ``how``: 'sum' adds two columns, 'product' multiplies them."""
    if how == "sum":
        return lambda a, b: a + b
    if how == "product":
        return lambda a, b: a * b
    raise ValueError(f"unknown combination {how!r}")


def combine_vectorised(how: str) -> Callable[[Column, Column], Column]:
    """The same combination as a pandas UDF (Arrow batches), for use where a Python body is needed."""
    op = {"sum": lambda a, b: a + b, "product": lambda a, b: a * b}[how]

    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return op(a.astype("float64"), b.astype("float64"))

    return run
