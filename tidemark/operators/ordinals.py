"""Positions and occurrence numbers without a global sort bottleneck.

Surrogate ids must follow staged order and the keyed diff pairs the n-th
expected row of a key with its n-th actual row. A window over the whole table
(or over one key) would put every row of the table (or of a hot key) in one
task. Instead rows are range-partitioned on the order, numbered within each
partition, and shifted by the row counts of earlier partitions: a table of one
row per partition, whose size is bounded by the partition count.

The numbered rows are stored (as Parquet under ``spark.checkpoint.dir``), so
the counts and the rows they offset come from the same materialised data, even
if an executor is lost and a task recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.operators.skew import salted_join
from tidemark.session import stored

_PID = "__pid"
_MID = "__mid"


def parallelism(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input (fewer partitions than cores) before CPU-heavy work.

    Large inputs already have many partitions and pass through untouched, so
    no shuffle is added at scale.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def positions(df: DataFrame, order: Sequence[Column | str], name: str = "_pos", materialize: bool = True) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (ties in any order).

    The input is stored once, so an expensive input (a mapping) is
    computed once for range sampling and numbering; the numbered rows are
    stored too, so partition counts and offsets describe exactly the
    rows they shift. A hash of the whole row breaks ties deterministically.
    Pass ``materialize=False`` when the input is already cheap to read twice
    (a table scan, or rows stored by the caller).
    """
    spark = df.sparkSession
    base = stored(df) if materialize else df
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tiebreak = F.xxhash64(*[F.col(c) for c in base.columns]).alias("__tie")
    numbered = stored(
        base.withColumn("__tie", tiebreak)
        .repartitionByRange(parallelism(spark), *cols, F.col("__tie"))
        .sortWithinPartitions(*cols, F.col("__tie"))
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        # Range bounds come from sampling seeded per evaluation: materialise the
        # numbering once so counts and rows agree.
        .drop("__tie")
    )
    counts = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__m0"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a proven bound, so broadcasting it is safe.
    offsets = counts.select(_PID, "__m0", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return numbered.join(F.broadcast(offsets), _PID).select(
        *[F.col(c) for c in df.columns],
        (F.col("__off") + F.col(_MID) - F.col("__m0")).alias(name),
    )


def occurrences(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str = "_occ",
                materialize: bool = True) -> DataFrame:
    """Add ``name``: 1-based occurrence of each row within its key, in ``order``.

    NULL keys form one group. A hot key is spread over many range partitions
    and salted in the join back to its first position, so no task holds a whole key.
    """
    positioned = positions(df, [*keys, *order], "__gpos", materialize)
    firsts = positioned.groupBy(*keys).agg(F.min("__gpos").alias("__first"))
    renamed = firsts.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__first")
    # One row per key on the right: salt hot keys so no task holds a whole hot key.
    joined = salted_join(positioned, renamed, list(keys), [f"__k_{k}" for k in keys], "inner",
                         null_safe=True, spread_by=["__gpos"],
                         side_bound=positioned.select(*keys, F.col("__gpos").alias("__first")))
    return joined.select(
        *[positioned[c] for c in df.columns],
        (F.col("__gpos") - F.col("__first") + 1).alias(name),
    )
