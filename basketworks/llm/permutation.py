"""A keyed permutation of 0..n-1 that needs no table.

A Feistel network permutes the smallest even-bit domain that holds n; a value that
lands at n or above is sent through again ("cycle walking") until it falls inside.
The domain is less than four times n, so a value walks a few steps on average. Any
task can compute the place of any row on its own, and a rerun gives the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6


def _scramble(half: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit mix (multiply and shift) of one half with a round key."""
    x = half + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where each index of 0..n-1 goes under the permutation that ``key`` selects."""
    half_bits = max(1, ((max(n, 2) - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half_bits) - 1)
    shift = np.uint64(half_bits)
    keys = [(key * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03 + 1) % (1 << 64) for r in range(ROUNDS)]
    out = np.asarray(index).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        value = out[walking]
        left, right = value >> shift, value & mask
        for k in keys:
            left, right = right, left ^ (_scramble(right, k) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= np.uint64(n)]
    return out.astype(np.int64)


def permuted(row: Column, n: int, key: int) -> Column:
    """The permutation as a column: ``row`` holds global row numbers 0..n-1."""

    @F.pandas_udf("bigint")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(permute(batch.to_numpy(), n, key))

    return place(row)
