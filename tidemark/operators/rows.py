"""Combining one-row aggregates without a cartesian join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put one-row frames with distinct columns next to each other as one row.

    The frames are unioned (each row carries only its own columns, the others
    NULL) and collapsed by a global aggregate that keeps the non-NULL value of
    every column. A value that is NULL on its own row stays NULL.
    """
    columns = [c for f in frames for c in f.columns]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return unioned.agg(*[F.max(c).alias(c) for c in columns])
