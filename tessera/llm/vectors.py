"""What the operators on embedding vectors share."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_by_value


def is_complete(vector: str) -> Column:
    """True for a vector without null, infinite and NaN entries; false for a null one."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def in_fixed_point(vector: str, scale: int, shift: int = 0, limit: int = 1 << 40) -> Column:
    """Every entry c as the whole number floor(``scale`` * c) + ``shift``; beyond ``limit`` it counts as that."""

    def whole(c: Column) -> Column:
        held = F.greatest(F.least(c.cast("double") * scale, F.lit(float(limit))), F.lit(-float(limit)))
        return F.floor(held) + F.lit(shift)

    return F.transform(vector, whole)


def usual_size(df: DataFrame, vector: str) -> int:
    """The length that most vectors of ``df`` have, the larger one on ties; 0 without rows."""
    sizes = df.groupBy(F.size(vector).alias("size")).count()
    found = sizes.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    return found or 0


def matrix(column: pd.Series) -> np.ndarray:
    """The equally long arrays of ``column`` as the rows of one matrix."""
    return np.stack(column.to_numpy())


def blocks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at least ``rows`` rows, but for the last."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


ship_by_value(sys.modules[__name__])
