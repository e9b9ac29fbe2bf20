"""LOOKUP: resolve a code or name to a value of another table.

The lookup side is first reduced to one row per normalised key (cleaned,
lower-cased text; NULL keys dropped), keeping the greatest value of an order
column, so the join can never multiply source rows. The join is a left join
in which keys that are hot in the source (one holder on a tenth of all rows)
are salted over many tasks (:mod:`tidemark.operators.skew`); Spark picks a
broadcast when the lookup side's size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` and a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import match_key
from tidemark.operators.skew import salted_join, sampled


def lookup_side(table: DataFrame, match: str, returns: str, order_by: str | None = None) -> DataFrame:
    """One row per lookup key: ``_key``, ``_value`` (greatest by ``order_by``) and ``_hit``."""
    key = match_key(F.col(match))
    if order_by is None or order_by == returns:
        reduced = (
            table.select(key.alias("_key"), F.col(returns).alias("_value"))
            .where(F.col("_key").isNotNull())
            .groupBy("_key")
            .agg(F.max("_value").alias("_value"))
        )
    else:
        reduced = (
            table.select(key.alias("_key"), F.col(returns).alias("_value"), F.col(order_by).alias("_order"))
            .where(F.col("_key").isNotNull())
            .groupBy("_key")
            .agg(F.max_by("_value", "_order").alias("_value"))
        )
    return reduced.withColumn("_hit", F.lit(True))


def resolve(
    df: DataFrame,
    source: Column,
    table: DataFrame,
    match: str,
    returns: str,
    prefix: str,
    order_by: str | None = None,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to the reduced lookup side.

    Adds ``{prefix}_key`` (the source key), ``{prefix}_value`` and
    ``{prefix}_hit`` (true on a match, NULL otherwise). Row count is unchanged.
    ``rows`` is a cheaper plan of the same rows (``df`` before other lookups) to find hot keys in.
    """
    side = lookup_side(table, match, returns, order_by).select(
        F.col("_key").alias(f"{prefix}_lkey"),
        F.col("_value").alias(f"{prefix}_value"),
        F.col("_hit").alias(f"{prefix}_hit"),
    )
    keyed = df.withColumn(f"{prefix}_key", match_key(source))
    joined = salted_join(keyed, side, [f"{prefix}_key"], [f"{prefix}_lkey"], "left",
                         sample=sampled(df if rows is None else rows).select(match_key(source).alias(f"{prefix}_key")),
                         side_bound=table.select(match, returns, *([order_by] if order_by else [])))
    return joined.drop(f"{prefix}_lkey")
