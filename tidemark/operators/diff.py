"""Keyed row diff between expected (derived) rows and actual (loaded) rows.

For a business key with ``e`` expected and ``a`` actual rows, the n-th
expected row (in staged order) pairs with the n-th actual row (in id order):
``min(e, a)`` pairs, ``max(e - a, 0)`` missing rows, ``max(a - e, 0)`` orphan
rows, and the key is a duplicate only when ``a > e > 0``. NULL keys match each
other and text compares case-sensitively. Compared cells are equal when they
are null-safe equal; decimals compare by value.

Both sides are shuffled once by key, then numbered and paired in place. A key with a large share of
the rows (the NULL key, say) is numbered by :func:`tidemark.operators.ordinals.occurrences` and paired by
(key, occurrence) instead, so it does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemark.functions.render import render_key, render_value
from tidemark.operators.ordinals import occurrences
from tidemark.operators.rows import side_by_side
from tidemark.operators.skew import hot_keys, key_matches, sampled
from tidemark.session import stored

# A key with more than this share of all rows is spread over many tasks.
HOT_SHARE = 0.005


@dataclass(frozen=True)
class DiffSpec:
    keys: tuple[str, ...]
    compared: tuple[str, ...]
    expected_order: tuple[str, ...] = ("_src_file", "_src_row")
    actual_order: tuple[str, ...] = ()
    expected_carry: tuple[str, ...] = ("_src_file", "_src_row")
    actual_carry: tuple[str, ...] = ()


def _null_safe(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def key_counts(expected: DataFrame, actual: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key on either side: expected_count, actual_count, pairs, missing, orphans, is_duplicate."""
    e = expected.groupBy(*keys).agg(F.count(F.lit(1)).alias("expected_count"))
    a = actual.groupBy(*keys).agg(F.count(F.lit(1)).alias("actual_count"))
    a = a.select(*[F.col(k).alias(f"__a_{k}") for k in keys], "actual_count")
    joined = e.join(a, _null_safe(e, a, [(k, f"__a_{k}") for k in keys]), "full_outer")
    return _with_pairing(joined.select(
        *[F.coalesce(F.col(k), F.col(f"__a_{k}")).alias(k) for k in keys],
        F.coalesce("expected_count", F.lit(0)).alias("expected_count"),
        F.coalesce("actual_count", F.lit(0)).alias("actual_count"),
    ))


def _with_pairing(counts: DataFrame) -> DataFrame:
    ec, ac = F.col("expected_count"), F.col("actual_count")
    return counts.select(
        "*",
        F.least(ec, ac).alias("pairs"),
        F.greatest(ec - ac, F.lit(0)).alias("missing"),
        F.greatest(ac - ec, F.lit(0)).alias("orphans"),
        ((ac > ec) & (ec > 0)).alias("is_duplicate"),
    )


def repeated_loads(paired: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The duplicate keys of :func:`key_counts`, from paired rows: one row per key with both counts.

    The actual rows beyond a key's expected ones tell both counts, so only they are grouped."""
    beyond = paired.where(~F.col("__e")).groupBy(*keys).agg(
        (F.min("_occ") - 1).alias("expected_count"), F.max("_occ").alias("actual_count"))
    return beyond.where(F.col("expected_count") > 0).withColumn("is_duplicate", F.lit(True))


def pair_rows(expected: DataFrame, actual: DataFrame, spec: DiffSpec, expected_is_cheap: bool = False) -> DataFrame:
    """Full outer pairing of expected and actual rows on (key, occurrence).

    Columns: the keys, ``_occ``, ``__e`` / ``__a`` presence flags, expected and
    actual carry columns, and ``e__<col>`` / ``a__<col>`` for compared columns.
    """
    keys = list(spec.keys)
    e_cols = list(dict.fromkeys([*keys, *spec.expected_carry, *spec.compared, *spec.expected_order]))
    a_cols = list(dict.fromkeys([*keys, *spec.actual_carry, *spec.compared, *spec.actual_order]))
    e = expected.select(*e_cols)
    # Expected rows are usually a mapping (expensive: materialise once); actual rows are a table.
    if not expected_is_cheap:
        e = stored(e)
    # The keys are shuffled as columns of their own, so the rest of each row goes without them.
    er = {c: F.when(F.col("__er").isNotNull(), F.col(c)) if c in keys else F.col(f"__er.{c}") for c in e_cols}
    ar = {c: F.when(F.col("__ar").isNotNull(), F.col(c)) if c in keys else F.col(f"__ar.{c}") for c in a_cols}
    rows = e.select(*keys, _rest(e_cols, keys).alias("__er")).unionByName(
        actual.select(*keys, _rest(a_cols, keys).alias("__ar")), allowMissingColumns=True)
    rows = rows.withColumn("__e", F.col("__er").isNotNull())
    order = [er[c] for c in spec.expected_order] + [ar[c] for c in spec.actual_order]
    # Rows that tie in order are numbered by a hash of all their values.
    order.append(F.when(F.col("__e"), F.xxhash64(*er.values())).otherwise(F.xxhash64(*ar.values())))

    # One shuffle by key serves the numbering and the pairing. Keys with too many rows for one task go apart.
    hot = hot_keys(sampled(rows), keys, min_share=HOT_SHARE)
    is_hot = F.coalesce(key_matches(keys, hot), F.lit(False))
    of_key = Window.partitionBy(F.xxhash64(*keys), *keys, "__e").orderBy(*order)
    numbered = rows.where(~is_hot).repartition(*keys).withColumn("_occ", F.row_number().over(of_key).cast("bigint"))
    paired = _paired(numbered, keys)
    if hot:
        paired = paired.unionByName(_paired(occurrences(rows.where(is_hot), [*keys, "__e"], order), keys))
    return paired.select(
        *keys,
        "_occ",
        F.col("__er").isNotNull().alias("__e"),
        F.col("__ar").isNotNull().alias("__a"),
        *[er[c].alias(c) for c in spec.expected_carry],
        *[ar[c].alias(c) for c in spec.actual_carry if c not in spec.expected_carry],
        *[er[c].alias(f"e__{c}") for c in spec.compared],
        *[ar[c].alias(f"a__{c}") for c in spec.compared],
    )


def _rest(columns: Sequence[str], keys: Sequence[str]) -> Column:
    """A row without its keys; never null, even where nothing else is left."""
    return F.struct(*[c for c in columns if c not in keys] or [F.lit(True).alias("__row")])


def _paired(numbered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The expected and the actual row of each key and occurrence side by side; there is one of each at most.

    Rows are sorted by a hash of the key first: keys that begin alike (``TX0000...``) are slow to tell apart."""
    return numbered.groupBy(F.xxhash64(*keys).alias("__hash"), *keys, "_occ").agg(
        F.max("__er").alias("__er"), F.max("__ar").alias("__ar"))


def key_text(keys: Sequence[str], schema: T.StructType) -> Column:
    return render_key([(k, F.col(k), schema[k].dataType) for k in keys])


def _differs(column: str) -> Column:
    return ~F.col(f"e__{column}").eqNullSafe(F.col(f"a__{column}"))


def mismatch_counts(paired: DataFrame, spec: DiffSpec) -> DataFrame:
    """The number of :func:`mismatches` of each compared column, counted without listing them."""
    counts = paired.where(F.col("__e") & F.col("__a")).agg(*[F.count_if(_differs(c)).alias(c) for c in spec.compared])
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("mismatches")) for c in spec.compared]
    return counts.select(F.inline(F.array(*cells)))


def cell_differences(paired: DataFrame, spec: DiffSpec, schema: T.StructType) -> Column:
    """Array of (column_name, expected, actual) for each differing compared cell of a pair."""
    cells = [
        F.when(
            _differs(c),
            F.struct(
                F.lit(c).alias("column_name"),
                render_value(F.col(f"e__{c}"), schema[c].dataType).alias("expected"),
                render_value(F.col(f"a__{c}"), schema[c].dataType).alias("actual"),
            ),
        )
        for c in spec.compared
    ]
    return F.array_compact(F.array(*cells))


def mismatches(paired: DataFrame, spec: DiffSpec, schema: T.StructType) -> DataFrame:
    """One row per pair and differing compared column."""
    pairs = paired.where(F.col("__e") & F.col("__a"))
    return pairs.select(
        *[F.col(c) for c in spec.expected_carry],
        *[F.col(c) for c in spec.actual_carry if c not in spec.expected_carry],
        key_text(spec.keys, schema).alias("key_text"),
        F.inline(cell_differences(pairs, spec, schema)),
    )


def missing_rows(paired: DataFrame, spec: DiffSpec, schema: T.StructType) -> DataFrame:
    return paired.where(F.col("__e") & ~F.col("__a")).select(
        *[F.col(c) for c in spec.expected_carry], key_text(spec.keys, schema).alias("key_text")
    )


def orphan_rows(paired: DataFrame, spec: DiffSpec, schema: T.StructType) -> DataFrame:
    return paired.where(F.col("__a") & ~F.col("__e")).select(
        *[F.col(c) for c in spec.actual_carry], key_text(spec.keys, schema).alias("key_text")
    )


def summary(paired: DataFrame, counts: DataFrame, spec: DiffSpec) -> DataFrame:
    """One row: expected_rows, actual_rows, matched, missing, orphans, duplicate_keys, mismatches."""
    n_diff = sum((_differs(c).cast("int") for c in spec.compared), F.lit(0))
    both = F.col("__e") & F.col("__a")
    row = paired.agg(
        F.count_if(F.col("__e")).alias("expected_rows"),
        F.count_if(F.col("__a")).alias("actual_rows"),
        F.count_if(both & (n_diff == 0)).alias("matched"),
        F.count_if(F.col("__e") & ~F.col("__a")).alias("missing"),
        F.count_if(F.col("__a") & ~F.col("__e")).alias("orphans"),
        F.coalesce(F.sum(F.when(both, n_diff)), F.lit(0)).cast("bigint").alias("mismatches"),
    )
    dup = counts.agg(F.count_if(F.col("is_duplicate")).alias("duplicate_keys"))
    return side_by_side(row, dup).select(
        "expected_rows", "actual_rows", "matched", "missing", "orphans", "duplicate_keys", "mismatches"
    )
