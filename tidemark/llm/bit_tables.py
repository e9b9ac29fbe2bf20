"""Sets of 64-bit keys as bit tables of fixed size, small enough to travel with every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_filter(keys: DataFrame, n_bits: int) -> bytes:
    """Table of ``n_bits`` bits (a power of two) with the low bits of every key of a one-column table set.

    The driver gets one row per 64-bit cell that has a set bit, so never more than the table's size.
    """
    bit = F.col(keys.columns[0]).bitwiseAND(F.lit(n_bits - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    cells = keys.select(F.shiftright(bit, 6).alias("cell"), one.alias("bits"))
    rows = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(n_bits // 64, "<i8")
    table[rows.column("cell").to_numpy()] = rows.column("bits").to_numpy()
    return table.tobytes()


def in_filter(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set; the table is given as bytes."""
    bits = keys & np.uint64(len(table) * 8 - 1)
    return (table[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
