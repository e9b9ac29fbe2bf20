"""Apply a mapping to a staged table: resolve, translate and type every column.

The result has one row per staged row (after the mapping's row filter):
``_src_file``, ``_src_row``, the typed target columns, and the first error of
the row in rule order as ``error_column``, ``error_kind`` and ``error_value``
(the rule's input text). Error kinds are ``cast``, ``unmapped``,
``lookup_miss`` and ``constraint``; constraint errors (text longer than its
column allows, NULL in a NOT NULL column) come after every rule error. Target
columns are NULL on a failing row.

The plan is lookups as left joins, then two projections (typed values and
per-rule errors, then the first error); no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping as MappingABC
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.casts import normalise, typed_from_normalised, typed_text
from tidemark.functions.text import clean_text, code_key
from tidemark.operators.lookup import resolve
from tidemark.operators.ordinals import spread
from tidemark.plans.spec import (
    TEMPLATE_TOKEN,
    Constant,
    Direct,
    Expression,
    Lookup,
    Mapping,
    Null,
    TargetContract,
    ValueMap,
)

ERROR_KINDS = ("cast", "unmapped", "lookup_miss", "constraint")
ROW_ID = ("_src_file", "_src_row")


class MappingSpecError(ValueError):
    """A mapping does not fit the staging or target schema."""

    def __init__(self, problems: list[tuple[str, str, str]]):
        self.problems = problems
        lines = "; ".join(f"{t}: {p} ({d})" for t, p, d in problems)
        super().__init__(f"mapping spec rejected: {lines}")


@dataclass(frozen=True)
class Problem:
    target_column: str
    problem: str
    detail: str


def check_mapping(
    mapping: Mapping,
    stage_columns: list[str],
    contract: TargetContract,
    table_columns: MappingABC[str, list[str]],
) -> list[Problem]:
    """List every way the spec does not fit the schemas, without reading a row."""
    problems: list[Problem] = []
    stage = set(stage_columns)
    seen: set[str] = set()
    for rule in mapping.rules:
        target = rule.target
        column = contract.column(target)
        if column is None or column.generated:
            problems.append(Problem(target, "unknown_target_column", target))
        if target in seen:
            problems.append(Problem(target, "duplicate_rule", target))
        seen.add(target)
        if isinstance(rule, (Direct, ValueMap, Lookup)):
            if not rule.source:
                problems.append(Problem(target, "source_column_unset", ""))
            elif rule.source not in stage:
                problems.append(Problem(target, "unknown_source_column", rule.source))
        if isinstance(rule, Lookup):
            columns = table_columns.get(rule.table)
            if columns is None:
                problems.append(Problem(target, "unknown_lookup_column", f"{rule.table} (no such table)"))
            else:
                wanted = [rule.match, rule.returns] + ([rule.order_by] if rule.order_by else [])
                missing = [c for c in wanted if c not in columns]
                if missing:
                    problems.append(Problem(target, "unknown_lookup_column", ", ".join(missing)))
        if isinstance(rule, Expression):
            unknown = [t for t in rule.tokens() if t not in stage]
            if unknown:
                problems.append(Problem(target, "unknown_template_token", ", ".join(unknown)))
        if isinstance(rule, ValueMap):
            merged: dict[str, str | None] = {}
            for code, value in rule.pairs:
                norm = code.strip().upper()
                if norm in merged and merged[norm] != value:
                    problems.append(Problem(target, "conflicting_map_codes", norm))
                merged[norm] = value
    for key in mapping.key:
        if contract.column(key) is None:
            problems.append(Problem(key, "unknown_key_column", key))
    return problems


def _normalised_pairs(rule: ValueMap) -> list[tuple[str, str | None]]:
    merged: dict[str, str | None] = {}
    for code, value in rule.pairs:
        merged[code.strip().upper()] = value
    return sorted(merged.items())


def _error(target: str, kind: str, raw: Column) -> Column:
    return F.struct(F.lit(target).alias("column"), F.lit(kind).alias("kind"), raw.cast("string").alias("value"))


def render_template(rule: Expression) -> Column:
    """The rule's template with ``{column}`` tokens replaced by staged text (NULL as empty)."""
    parts: list[Column] = []
    pos = 0
    text = rule.template
    for m in TEMPLATE_TOKEN.finditer(text):
        if m.start() > pos:
            parts.append(F.lit(text[pos : m.start()]))
        parts.append(F.coalesce(F.col(m.group(1)).cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(text):
        parts.append(F.lit(text[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def _typed_lookup_value(value: Column, value_type: T.DataType, dtype: T.DataType):
    if value_type == dtype:
        return value, F.lit(False)
    if isinstance(value_type, T.StringType):
        typed = typed_text(value, dtype)
        return typed.value, typed.failed
    # Render a typed value as text and type it again, like any other input.
    typed = typed_text(value.cast("string"), dtype)
    return typed.value, typed.failed


def apply_mapping(
    stage: DataFrame,
    mapping: Mapping,
    contract: TargetContract,
    tables: MappingABC[str, DataFrame] | None = None,
    keep_columns: tuple[str, ...] = (),
    check_constraints: bool = True,
) -> DataFrame:
    """Map staged rows onto the target contract; see the module docstring.

    With ``check_constraints=False`` only rule errors are reported, so rows
    that a target would refuse keep their typed values (for constraint reports).
    """
    tables = dict(tables or {})
    problems = check_mapping(
        mapping, stage.columns, contract, {name: df.columns for name, df in tables.items()}
    )
    if problems:
        raise MappingSpecError([(p.target_column, p.problem, p.detail) for p in problems])

    # Cleaning, lookups and typing are CPU-heavy: spread a narrow input (a few
    # large files) over the cores first; a wide input passes through untouched.
    df = spread(stage)
    if mapping.row_filter:
        df = df.where(F.expr(mapping.row_filter))

    # Lookups: one left join per rule against a side reduced to one row per key.
    lookup_types: dict[int, T.DataType] = {}
    rows = df
    for i, rule in enumerate(mapping.rules):
        if isinstance(rule, Lookup):
            table = tables[rule.table]
            lookup_types[i] = table.schema[rule.returns].dataType
            df = resolve(df, F.col(rule.source), table, rule.match, rule.returns, f"__lk{i}", rule.order_by, rows)
            # The next lookup may shuffle the rows: the key's text need not go along.
            miss = F.col(f"__lk{i}_key").isNotNull() & F.col(f"__lk{i}_hit").isNull()
            df = df.withColumn(f"__lk{i}_miss", miss).drop(f"__lk{i}_key")
            # Nor need the staged text, except where an error will quote it or something else reads it.
            others = replace(mapping, rules=mapping.rules[:i] + mapping.rules[i + 1 :]).source_columns_read()
            if rule.source not in {*others, *keep_columns, *ROW_ID} and lookup_types[i] == contract.column(rule.target).dtype:
                df = df.withColumn(rule.source, F.when(F.col(f"__lk{i}_miss"), F.col(rule.source)))

    # Stage 1: raw input text of each rule and its cleaned form, computed once.
    keep = [F.col(c) for c in ROW_ID if c in df.columns] + [F.col(c) for c in keep_columns]
    lookup_cols = [F.col(c) for c in df.columns if c.startswith("__lk")]
    prepared: list[Column] = []
    for i, rule in enumerate(mapping.rules):
        if isinstance(rule, (Direct, ValueMap, Lookup)):
            raw = F.col(rule.source).cast("string")
        elif isinstance(rule, Constant):
            raw = F.lit(rule.value).cast("string")
        elif isinstance(rule, Expression):
            raw = render_template(rule)
        else:
            raw = F.lit(None).cast("string")
        prepared.append(raw.alias(f"__r{i}"))
        if isinstance(rule, ValueMap):
            prepared.append(code_key(raw).alias(f"__t{i}"))
        elif isinstance(rule, (Direct, Constant, Expression)):
            prepared.append(clean_text(raw).alias(f"__t{i}"))
    cleaned = df.select(*keep, *lookup_cols, *prepared)
    normalised = [
        normalise(F.col(f"__t{i}"), contract.column(rule.target).dtype).alias(f"__n{i}")
        for i, rule in enumerate(mapping.rules)
        if isinstance(rule, (Direct, Constant, Expression))
    ]
    staged = cleaned.select("*", *normalised)

    # Stage 2: typed value of each rule, in a projection of its own: its error is told by the value, and
    # typing that stood in both would run twice for each row.
    values: list[Column] = []
    errors: list[Column] = []
    for i, rule in enumerate(mapping.rules):
        dtype = contract.column(rule.target).dtype
        raw, t = F.col(f"__r{i}"), F.col(f"__t{i}") if not isinstance(rule, (Null, Lookup)) else None
        if isinstance(rule, Null):
            value, error = F.lit(None).cast(dtype), F.lit(None)
        elif isinstance(rule, (Direct, Constant, Expression)):
            value = typed_from_normalised(t, F.col(f"__n{i}"), dtype).value
            error = F.when(t.isNotNull() & F.col(f"__v{i}").isNull(), _error(rule.target, "cast", raw))
        elif isinstance(rule, ValueMap):
            pairs = _normalised_pairs(rule)
            table = F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v).cast("string"))])
            hit = F.map_contains_key(table, t)
            miss = t.isNotNull() & ~hit
            text = F.when(hit, F.try_element_at(table, t))
            if rule.allow_unmapped:
                text = text.when(miss, F.lit(rule.default).cast("string"))
            typed = typed_text(text, dtype)
            value = typed.value
            error = F.when(miss, _error(rule.target, "unmapped", raw)) if not rule.allow_unmapped else F.lit(None)
            error = F.coalesce(error, F.when(typed.failed, _error(rule.target, "cast", raw)))
        elif isinstance(rule, Lookup):
            miss, hit, found = F.col(f"__lk{i}_miss"), F.col(f"__lk{i}_hit"), F.col(f"__lk{i}_value")
            hit_value, hit_failed = _typed_lookup_value(found, lookup_types[i], dtype)
            value = F.when(hit.isNotNull(), hit_value)
            failed = hit.isNotNull() & hit_failed
            if rule.allow_unmapped:
                fallback = typed_text(F.lit(rule.default).cast("string"), dtype)
                value = value.when(miss, fallback.value)
                failed = failed | (miss & fallback.failed)
                error = F.when(failed, _error(rule.target, "cast", raw))
            else:
                error = F.when(miss, _error(rule.target, "lookup_miss", raw)).when(
                    failed, _error(rule.target, "cast", raw)
                )
        else:
            raise TypeError(f"unknown rule kind {type(rule).__name__}")
        values.append(value.alias(f"__v{i}"))
        errors.append(error.alias(f"__e{i}"))

    typed_df = staged.select("*", *values).select(
        *keep, *[F.col(f"__{x}{i}") for x in "vr" for i in range(len(mapping.rules))], *errors)

    # Constraint checks run after every rule error.
    constraint_errors: list[Column] = []
    for i, rule in enumerate(mapping.rules if check_constraints else ()):
        column = contract.column(rule.target)
        v = F.col(f"__v{i}")
        raw = F.col(f"__r{i}")
        if column.max_length is not None and isinstance(column.dtype, T.StringType):
            constraint_errors.append(
                F.when(F.length(v) > column.max_length, _error(rule.target, "constraint", raw))
            )
        if not column.nullable:
            constraint_errors.append(F.when(v.isNull(), _error(rule.target, "constraint", raw)))
    rule_errors = [F.col(f"__e{i}") for i in range(len(mapping.rules))]
    first_error = F.coalesce(*rule_errors, *constraint_errors, F.lit(None).cast(
        "struct<column:string,kind:string,value:string>"))

    with_error = typed_df.withColumn("__error", first_error)
    outputs = [F.col(c) for c in ROW_ID if c in df.columns] + [F.col(c) for c in keep_columns]
    index = {rule.target: i for i, rule in enumerate(mapping.rules)}
    for column in contract.mapped_columns:
        if column.name in index:
            v = F.col(f"__v{index[column.name]}")
        else:
            v = F.lit(None).cast(column.dtype)
        outputs.append(F.when(F.col("__error").isNull(), v).cast(column.dtype).alias(column.name))
    outputs += [
        F.col("__error.column").alias("error_column"),
        F.col("__error.kind").alias("error_kind"),
        F.col("__error.value").alias("error_value"),
    ]
    # Emit each row through a one-element generator: filters on the outputs
    # (such as "no error") then run after typing, instead of being pushed below
    # it with every typing expression copied into the filter.
    return with_error.select(F.inline(F.array(F.struct(*outputs))))


def clean_rows(mapped: DataFrame) -> DataFrame:
    """Rows of a mapped table that carry no error."""
    return mapped.where(F.col("error_kind").isNull())


def reject_rows(mapped: DataFrame) -> DataFrame:
    """Rows of a mapped table that carry an error (one per row, the first)."""
    return mapped.where(F.col("error_kind").isNotNull())
