"""Control totals and declared cross-table invariants.

Control totals compare the derived (expected) rows of a mapping with the
loaded target: the row count and the sum of every numeric column the mapping
carries directly, with zero tolerance. An empty sum counts as 0.

Declared invariants compare an aggregate of one table with an aggregate of
another within an absolute, inclusive tolerance. All measures of one table are
computed in a single aggregation, so each table is scanned once. SUM ignores
NULLs and is NULL over no values, COUNT counts rows, VALUE is the column's
value only when the table has exactly one row. A NULL side fails the check.
"""

from __future__ import annotations

from collections.abc import Mapping as MappingABC
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.rows import side_by_side
from tidemark.plans.spec import Direct, Mapping, TargetContract

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)
AGGREGATES = ("SUM", "COUNT", "AVG", "MIN", "MAX", "VALUE")


def direct_numeric_columns(mapping: Mapping, contract: TargetContract) -> list[str]:
    """Target columns that a DIRECT rule fills with a numeric type, in contract order."""
    direct = {r.target for r in mapping.rules if isinstance(r, Direct)}
    return [c.name for c in contract.mapped_columns if c.name in direct and isinstance(c.dtype, _NUMERIC)]


def control_totals(
    expected: DataFrame, actual: DataFrame, sum_columns: Sequence[str], scale: int = 4
) -> DataFrame:
    """One row per check (row_count, sum_<column>): expected, actual, variance, passed."""
    dtype = T.DecimalType(38, scale)

    def measures(df: DataFrame, prefix: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).cast(dtype).alias(f"{prefix}row_count")]
        aggs += [
            F.coalesce(F.sum(F.col(c).cast(dtype)), F.lit(0).cast(dtype)).cast(dtype).alias(f"{prefix}sum_{c}")
            for c in sum_columns
        ]
        return df.agg(*aggs)

    both = side_by_side(measures(expected, "e_"), measures(actual, "a_"))
    names = ["row_count"] + [f"sum_{c}" for c in sum_columns]
    checks = F.array(
        *[
            F.struct(
                F.lit(n).alias("check_name"),
                F.col(f"e_{n}").alias("expected_value"),
                F.col(f"a_{n}").alias("actual_value"),
            )
            for n in names
        ]
    )
    rows = both.select(F.inline(checks))
    variance = (F.col("expected_value") - F.col("actual_value")).cast(dtype)
    return rows.select(
        "check_name",
        "expected_value",
        "actual_value",
        variance.alias("variance"),
        F.coalesce(F.abs(variance) <= F.lit(0), F.lit(False)).alias("passed"),
    )


@dataclass(frozen=True)
class Measure:
    table: str
    aggregate: str
    column: str | None = None

    def key(self) -> str:
        return f"{self.table}__{self.aggregate.lower()}__{self.column or 'rows'}"


@dataclass(frozen=True)
class Invariant:
    label: str
    left: Measure
    right: Measure
    tolerance: Decimal = Decimal(0)


def _measure(m: Measure, dtype: T.DecimalType) -> Column:
    agg = m.aggregate.upper()
    if agg == "COUNT":
        return F.count(F.lit(1)).cast(dtype)
    c = F.col(m.column).cast(dtype)
    if agg == "SUM":
        return F.sum(c).cast(dtype)
    if agg == "AVG":
        return F.avg(c).cast(dtype)
    if agg == "MIN":
        return F.min(c)
    if agg == "MAX":
        return F.max(c)
    if agg == "VALUE":
        return F.when(F.count(F.lit(1)) == 1, F.max(c))
    raise ValueError(f"unknown aggregate {m.aggregate}")


def evaluate_invariants(
    invariants: Sequence[Invariant], tables: MappingABC[str, DataFrame], scale: int = 4
) -> DataFrame:
    """One row per invariant: left_value, right_value, variance, tolerance, passed."""
    dtype = T.DecimalType(38, scale)
    by_table: dict[str, dict[str, Measure]] = {}
    for inv in invariants:
        for m in (inv.left, inv.right):
            if m.aggregate.upper() not in AGGREGATES:
                raise ValueError(f"unknown aggregate {m.aggregate} in {inv.label}")
            by_table.setdefault(m.table, {})[m.key()] = m
    frames = [
        tables[name].agg(*[_measure(m, dtype).alias(k) for k, m in measures.items()])
        for name, measures in by_table.items()
    ]
    values = side_by_side(*frames)
    checks = F.array(
        *[
            F.struct(
                F.lit(inv.label).alias("check_label"),
                F.col(inv.left.key()).cast(dtype).alias("left_value"),
                F.col(inv.right.key()).cast(dtype).alias("right_value"),
                F.lit(inv.tolerance).cast(dtype).alias("tolerance"),
            )
            for inv in invariants
        ]
    )
    rows = values.select(F.inline(checks))
    variance = (F.col("left_value") - F.col("right_value")).cast(dtype)
    return rows.select(
        "check_label",
        "left_value",
        "right_value",
        variance.alias("variance"),
        "tolerance",
        F.coalesce(F.abs(variance) <= F.col("tolerance"), F.lit(False)).alias("passed"),
    )
