"""Word and window hashes shared by the corpus operators.

Words are runs of bytes other than ASCII white space; A to Z compare as lower
case where a caller asks for it.  All hashes are 64-bit and the same on every
machine, so they can meet in a shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.session import ship_by_value

ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """One hash per word of ``text``, in order; none for a null or blank text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = (raw.lower() if lower else raw).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, built by doubling."""
    if width < 1 or len(words) < width:
        return np.empty(0, np.uint64)
    out, covered = None, 0
    power, size, factor = words, 1, int(ODD)
    while width:
        if width & 1:
            if out is None:
                out = power
            else:
                n = min(len(out), len(power) - covered)
                out = out[:n] * np.uint64(factor) + power[covered : covered + n]
            covered += size
        width >>= 1
        if width:
            power = power[:-size] * np.uint64(factor) + power[size:]
            size, factor = 2 * size, factor * factor * int(ODD) % 2**64
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def frames(parts: Iterable[tuple], names: list[str], rows: int = 1 << 18) -> Iterator[pd.DataFrame]:
    """Frames of about ``rows`` rows from (doc_id, array, ...) tuples with equally long arrays.

    One large frame passes to Spark much faster than one per document.
    """
    held, size = [], 0

    def joined() -> pd.DataFrame:
        ids, *columns = zip(*held, strict=True)
        data = {"doc_id": np.repeat(np.array(ids, np.int64), [len(a) for a in columns[0]])}
        return pd.DataFrame(data | {n: np.concatenate(c) for n, c in zip(names, columns, strict=True)})

    for part in parts:
        if len(part[1]):
            held.append(part)
            size += len(part[1])
        if size >= rows:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def in_part(column: str, modulus: int, remainder: int) -> Column:
    """True where the crc32 of the id written as text leaves ``remainder``."""
    return F.crc32(F.col(column).cast("string")) % modulus == remainder


ship_by_value(sys.modules[__name__])
