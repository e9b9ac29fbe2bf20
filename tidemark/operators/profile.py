"""Profiles of staged and loaded tables that guide a migration.

Every profile is an aggregate (partial aggregation before the shuffle, so a
hot value costs one combined row per task) or a join of small aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.functions.text import clean_text, code_key


def stack(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: ``column_name`` and ``value`` (as text)."""
    return df.select(
        *keep,
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ),
    )


def key_uniqueness(df: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """For each candidate key: duplicate values, rows in duplicates, and whether it is unique.

    All candidates are grouped in one pass with grouping sets; NULL equals NULL.
    """
    columns = list(dict.fromkeys(c for cand in candidates for c in cand))
    grouped = df.groupingSets([[F.col(c) for c in cand] for cand in candidates], *columns).agg(
        F.count(F.lit(1)).alias("__n"), F.grouping_id().alias("__gid")
    )
    labels = []
    for cand in candidates:
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in cand)
        labels.append((gid, ", ".join(cand)))
    label_map = F.create_map(*[x for gid, label in labels for x in (F.lit(gid).cast("long"), F.lit(label))])
    dups = grouped.where(F.col("__n") > 1).groupBy("__gid").agg(
        F.count(F.lit(1)).alias("duplicate_values"), F.sum("__n").alias("rows_in_duplicates")
    )
    spark = df.sparkSession
    cands = spark.createDataFrame(labels, "gid long, candidate string")
    joined = cands.join(dups, cands["gid"] == dups["__gid"].cast("long"), "left")
    dv = F.coalesce(F.col("duplicate_values"), F.lit(0)).cast("bigint")
    return joined.select(
        "candidate",
        dv.alias("duplicate_values"),
        F.coalesce(F.col("rows_in_duplicates"), F.lit(0)).cast("bigint").alias("rows_in_duplicates"),
        (dv == 0).alias("unique"),
    )


def repeated_values(df: DataFrame, column: str, origin: str = "_src_file") -> DataFrame:
    """Values held by two or more rows (NULL is one value), with rows and distinct origins."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(origin).alias("distinct_files"))
        .where(F.col("row_count") >= 2)
    )


def code_domain(df: DataFrame, column: str, cap: int = 40) -> DataFrame:
    """Sorted distinct non-blank values, verbatim, capped at ``cap`` (a bounded top list)."""
    values = df.select(F.col(column).alias("value")).where(clean_text("value").isNotNull()).distinct()
    top = values.orderBy("value").limit(cap)
    # The window runs over at most ``cap`` rows.
    return top.select(F.row_number().over(Window.orderBy("value")).cast("int").alias("position"), "value")


def code_frequency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per raw value of each column, NULL included, most frequent first."""
    return (
        stack(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("column_name", F.desc("row_count"), "value")
    )


def value_map_drift(spark: SparkSession, df: DataFrame, code_maps) -> DataFrame:
    """Codes in use against each value map: mapped, new (batch only) or absent (map only)."""
    batch = (
        stack(df, [c for c, _ in code_maps])
        .select("column_name", code_key("value").alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    rows = [(column, code.strip().upper(), letter) for column, pairs in code_maps for code, letter in pairs]
    maps = spark.createDataFrame(rows, "m_column string, m_code string, target_code string")
    joined = batch.join(
        maps, (batch["column_name"] == maps["m_column"]) & (batch["code"] == maps["m_code"]), "full_outer"
    )
    return joined.select(
        F.coalesce("column_name", "m_column").alias("column_name"),
        F.coalesce("code", "m_code").alias("code"),
        F.when(F.col("code").isNull(), F.lit("absent"))
        .when(F.col("m_code").isNull(), F.lit("new"))
        .otherwise(F.lit("mapped"))
        .alias("state"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        "target_code",
    )


def non_blank_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column: rows whose cleaned value is not NULL, and all rows."""
    counted = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(clean_text(c).isNotNull()).alias(c) for c in columns],
    )
    return counted.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("non_blank"),
                        F.col("__total").alias("total_rows"),
                    )
                    for c in columns
                ]
            )
        )
    )


def latest_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` for each ``key`` (aggregate, no window)."""
    picked = df.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(order)).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in columns if c != key])


def children_total(
    parents: DataFrame, children: DataFrame, key: str, child_value: str, parent_value: str,
    total_type: T.DecimalType = T.DecimalType(30, 4), variance_type: T.DecimalType = T.DecimalType(31, 4),
) -> DataFrame:
    """Per parent: the sum of its children's values (NULL without children) and its variance."""
    totals = children.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum(child_value).cast(total_type).alias("migrated_units")
    )
    joined = parents.join(totals, key, "left")
    return joined.select(
        *parents.columns,
        "migrated_units",
        (F.col("migrated_units") - F.col(parent_value)).cast(variance_type).alias("variance"),
    )
