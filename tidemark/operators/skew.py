"""Joins that stay balanced when one key holds a large share of the rows.

A join of a large table to a side with one row per key sends every row of a
key to one task. When a key holds a third of the rows (one nominee holder, one
file, one NULL key), that task does a third of the work. The large side is
therefore sampled first; keys whose sampled share exceeds a fair share of one
task are "hot". Rows of hot keys get a salt spread over ``salts`` values and
the one-row-per-key side replicates only its hot keys' rows once per salt, so
a hot key's rows spread over ``salts`` tasks. Cold keys join as usual.

A side whose measured size fits ``spark.sql.autoBroadcastJoinThreshold`` is
broadcast instead: the large side is then not shuffled at all and no key can
be hot. So is a side of up to 10 MiB, unless broadcasts are off: the threshold
guards against estimates that are too low, and a measured size is none. The
hot-key list is bounded (at most ``2 / min_share`` keys).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_FRACTION = 0.01
MIN_SHARE = 0.02
SEEN_OFTEN = 5
SALTS = 32
# A side measured to be this small is broadcast even where the threshold for Spark's own estimates is lower.
SMALL_SIDE = 10 << 20


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def broadcast_limit(spark) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes (-1 when broadcasting is off)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b")).strip().lower()
    m = re.fullmatch(r"(-?[0-9]+)\s*([a-z]*)", text)
    if not m or int(m.group(1)) < 0:
        return -1
    return int(m.group(1)) * _UNITS.get(m.group(2), 1)


def measured_size(df: DataFrame) -> int:
    """Bytes of ``df`` as measured by one aggregate: text lengths plus 8 bytes per other value."""
    sizes = [
        F.coalesce(F.length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, T.StringType) else F.lit(8)
        for f in df.schema.fields
    ]
    row_bytes = sum(sizes[1:], sizes[0]) + F.lit(16) if sizes else F.lit(16)
    return int(df.agg(F.sum(row_bytes)).first()[0] or 0)


def sampled(rows: DataFrame) -> DataFrame:
    """The sample of ``rows`` in which hot keys are looked for."""
    return rows.sample(fraction=SAMPLE_FRACTION, seed=17)


def hot_keys(sample: DataFrame, keys: Sequence[str], min_share: float = MIN_SHARE) -> list[tuple]:
    """Keys holding about ``min_share`` or more of a sample of rows (NULL keys included).

    They are counted in one pass, with the total, and half the share is enough, as a sample may hold fewer rows of a
    key than its due. A key seen less than ``SEEN_OFTEN`` times is none, so unique keys never count as hot.
    """
    counts = sample.select(F.struct(*keys).alias("__k")).rollup("__k").agg(
        F.count(F.lit(1)).alias("__n"), F.grouping("__k").alias("__total"))
    rows = counts.where((F.col("__n") >= SEEN_OFTEN) | (F.col("__total") == 1)).orderBy(
        F.desc("__total"), F.desc("__n")).limit(1 + int(2 / min_share)).collect()
    least = min_share / 2 * rows[0]["__n"] if rows else 0
    return [tuple(r["__k"][k] for k in keys) for r in rows if not r["__total"] and r["__n"] >= least]


def key_matches(keys: Sequence[str], hot: list[tuple]) -> Column:
    if len(keys) == 1:
        values = [v[0] for v in hot if v[0] is not None]
        cond = F.col(keys[0]).isin(values) if values else F.lit(False)
        return cond | F.col(keys[0]).isNull() if any(v[0] is None for v in hot) else cond
    cond = F.lit(False)
    for values in hot:
        one = F.lit(True)
        for k, v in zip(keys, values):
            c = F.col(k)
            one = one & (c.isNull() if v is None else (c == F.lit(v)))
        cond = cond | one
    return cond


def salted_join(
    big: DataFrame,
    side: DataFrame,
    big_keys: Sequence[str],
    side_keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    salts: int = SALTS,
    spread_by: Sequence[str] | None = None,
    sample: DataFrame | None = None,
    side_bound: DataFrame | None = None,
) -> DataFrame:
    """Join ``big`` to ``side`` (one row per key), salting keys that are hot in ``big``.

    ``spread_by`` names the columns hashed to choose a hot row's salt (the
    staged row id when present, else all columns). ``sample`` is a sample of
    the rows with the same key columns to find hot keys in (drawn from ``big`` by default).
    ``side_bound`` is a cheaper plan at least as large as ``side`` (for example
    the table a one-row-per-key side is reduced from) whose size is measured.
    Returns the columns of both sides, without the salt.
    """
    cond = None
    for bk, sk in zip(big_keys, side_keys):
        c = big[bk].eqNullSafe(side[sk]) if null_safe else big[bk] == side[sk]
        cond = c if cond is None else cond & c
    limit = broadcast_limit(big.sparkSession)
    if limit > 0 and measured_size(side if side_bound is None else side_bound) <= max(limit, SMALL_SIDE):
        # Measured to fit: broadcast it, the large side is not shuffled and no key is hot.
        return big.join(F.broadcast(side), cond, how)
    hot = hot_keys(sampled(big) if sample is None else sample, big_keys)
    if not hot:
        return big.join(side, cond, how)
    default = ["_src_file", "_src_row"] if {"_src_file", "_src_row"} <= set(big.columns) else big.columns
    spread_cols = [F.col(c) for c in (spread_by or default)]
    salted_big = big.withColumn(
        "__salt", F.when(key_matches(big_keys, hot), F.pmod(F.xxhash64(*spread_cols), F.lit(salts))).otherwise(0)
    )
    salted_side = side.withColumn(
        "__salt",
        F.explode(F.when(key_matches(side_keys, hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).withColumnRenamed("__salt", "__side_salt")
    cond = None
    for bk, sk in zip(big_keys, side_keys):
        c = salted_big[bk].eqNullSafe(salted_side[sk]) if null_safe else salted_big[bk] == salted_side[sk]
        cond = c if cond is None else cond & c
    joined = salted_big.join(salted_side, cond & (salted_big["__salt"] == salted_side["__side_salt"]), how)
    return joined.drop("__salt", "__side_salt")
