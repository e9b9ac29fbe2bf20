"""Connected components of a link table, and tables written once between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_workspace


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    What follows reads those files, so neither a second use nor a lost executor
    repeats the work behind them.
    """
    spark = df.sparkSession
    path = f"{new_workspace(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _state(edges: DataFrame) -> tuple:
    hashes = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashes)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has two long columns; direction, repeats, self-links and nulls do
    not matter. Returns ``node`` and ``component`` for every id on a link to
    another id; an empty table gives an empty result. Links are rewired towards
    the smallest neighbour (large-star and small-star steps), which takes a
    logarithmic number of rounds and never gathers a component in one task.
    """
    first, second = links.columns[:2]
    edges = written(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where("a > b")
        .distinct(),
        "links",
    )
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        roots = wide.groupBy("a").agg(F.min("b").alias("m"))
        onward = wide.join(roots, "a").where("b > m").select("b", "m")
        edges = written(onward.union(roots.select("a", "m")).toDF("a", "b").distinct(), "links")
        before, now = now, _state(edges)
    return edges.union(edges.select("b", F.col("b").alias("c")).distinct()).toDF("node", "component")
