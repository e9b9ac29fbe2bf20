"""Validate a loaded target against its extract and keep the evidence.

The expected side is the mapping derived again from staging (rows that cannot
be derived are derivation errors and are left out); the actual side is the
target. The verdict is PASS only with no missing row, orphan, duplicate key,
mismatched cell, derivation error or (where gated) failed aggregate check.
Evidence is written as tables: summary, mismatches, missing, orphans,
duplicates, aggregates, coverage and derivation errors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import diff as D
from tidemark.operators.mapping import clean_rows, reject_rows
from tidemark.operators.rows import side_by_side
from tidemark.operators.totals import control_totals, direct_numeric_columns
from tidemark.plans.spec import Mapping, TargetContract
from tidemark.session import stored

SUMMARY_COLUMNS = (
    "expected_rows", "actual_rows", "matched", "missing", "orphans", "duplicate_keys", "mismatches",
    "derivation_errors", "failed_aggregates", "status",
)


class ValidationRefused(ValueError):
    """Validation needs a declared business key."""


@dataclass
class Validation:
    spec: D.DiffSpec
    schema: T.StructType
    paired: DataFrame
    counts: DataFrame
    derivation_errors: DataFrame
    aggregates: DataFrame
    coverage: DataFrame
    summary: DataFrame

    def mismatches(self) -> DataFrame:
        return D.mismatches(self.paired, self.spec, self.schema)

    def missing(self) -> DataFrame:
        return D.missing_rows(self.paired, self.spec, self.schema)

    def orphans(self) -> DataFrame:
        return D.orphan_rows(self.paired, self.spec, self.schema)

    def duplicates(self) -> DataFrame:
        keys = list(self.spec.keys)
        return self.counts.where("is_duplicate").select(*keys, "expected_count", "actual_count")

    def evidence(self) -> dict[str, DataFrame]:
        return {
            "summary": self.summary,
            "mismatches": self.mismatches(),
            "missing": self.missing(),
            "orphans": self.orphans(),
            "duplicates": self.duplicates(),
            "aggregates": self.aggregates,
            "coverage": self.coverage,
            "derivation_errors": self.derivation_errors,
        }


def diff_spec(mapping: Mapping, contract: TargetContract, compared: Sequence[str]) -> D.DiffSpec:
    if not mapping.key:
        raise ValidationRefused(f"mapping {mapping.name} declares no business key; validation refused")
    generated = contract.generated
    id_cols = (generated.name,) if generated is not None else tuple(compared)
    return D.DiffSpec(
        keys=tuple(mapping.key),
        compared=tuple(compared),
        actual_order=id_cols,
        actual_carry=(generated.name,) if generated is not None else (),
    )


def column_coverage(
    actual: DataFrame, contract: TargetContract, mapping: Mapping, mismatch_counts: DataFrame
) -> DataFrame:
    """One row per target column: position, label, NULL count and mismatch count.

    ``mismatch_counts`` has the mismatches of each compared column (:func:`tidemark.operators.diff.mismatch_counts`).
    """
    ruled = {r.target for r in mapping.rules}

    def label(name: str, generated: bool) -> str:
        if generated:
            return "generated"
        if name in mapping.key:
            return "key"
        return "compared" if name in ruled else "no_rule"

    nulls = actual.agg(*[F.count_if(F.col(c.name).isNull()).alias(c.name) for c in contract.columns])
    stacked = nulls.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c.name).alias("column_name"),
                        F.lit(i).alias("position"),
                        F.lit(label(c.name, c.generated)).alias("label"),
                        F.col(c.name).alias("null_count"),
                    )
                    for i, c in enumerate(contract.columns, start=1)
                ]
            )
        )
    )
    joined = stacked.join(mismatch_counts, "column_name", "left")
    return joined.select(
        "column_name",
        "position",
        "label",
        "null_count",
        F.when(F.col("label").isin("generated", "key"), F.lit(0))
        .otherwise(F.coalesce(F.col("mismatches"), F.lit(0)))
        .cast("bigint")
        .alias("mismatch_count"),
    ).orderBy("position")


def validate(
    mapped: DataFrame,
    actual: DataFrame,
    mapping: Mapping,
    contract: TargetContract,
    compared: Sequence[str],
    invariants: DataFrame | None = None,
    gate_on_aggregates: bool = True,
    mapped_is_cheap: bool = False,
) -> Validation:
    """Diff, reconcile and judge; see the module docstring."""
    spec = diff_spec(mapping, contract, compared)
    # The derived rows feed the diff, the totals and the derivation errors: compute them once.
    mapped = mapped if mapped_is_cheap else stored(mapped)
    expected = clean_rows(mapped)
    schema = actual.schema
    paired = stored(D.pair_rows(expected, actual, spec, expected_is_cheap=True))
    counts = D.repeated_loads(paired, spec.keys)
    totals = control_totals(expected, actual, direct_numeric_columns(mapping, contract))
    aggregates = totals.select(
        F.col("check_name").alias("check"),
        F.col("expected_value").alias("left_value"),
        F.col("actual_value").alias("right_value"),
        "variance",
        F.lit(0).cast("decimal(38,4)").alias("tolerance"),
        "passed",
    )
    if invariants is not None:
        aggregates = aggregates.unionByName(
            invariants.select(
                F.col("check_label").alias("check"), "left_value", "right_value", "variance", "tolerance", "passed"
            )
        )
    errors = reject_rows(mapped)
    coverage = column_coverage(actual, contract, mapping, D.mismatch_counts(paired, spec))
    diff_row = D.summary(paired, counts, spec)
    extra = side_by_side(
        errors.agg(F.count(F.lit(1)).alias("derivation_errors")),
        aggregates.agg(F.count_if(~F.col("passed")).alias("failed_aggregates")),
    )
    both = side_by_side(diff_row, extra)
    gates = ["missing", "orphans", "duplicate_keys", "mismatches", "derivation_errors"]
    if gate_on_aggregates:
        gates.append("failed_aggregates")
    clean = None
    for g in gates:
        c = F.col(g) == 0
        clean = c if clean is None else clean & c
    summary = both.select(
        *[F.col(c) for c in SUMMARY_COLUMNS[:-1]],
        F.when(clean, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )
    return Validation(spec, schema, paired, counts, errors, aggregates, coverage, summary)
