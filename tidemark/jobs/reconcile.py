"""Reconciliation jobs: keyed diffs, control totals, invariants and verdicts.

Expected rows are the registry mappings derived again from staging; actual
rows are the loaded targets. Diff findings, totals and verdicts are computed
as DataFrame plans; validation runs also write their evidence tables and a
log row in the lasting store of the tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.render import render_key, render_value
from tidemark.jobs.mapping import map_companies, map_holders, map_transactions, mapped
from tidemark.operators import diff as D
from tidemark.operators.load import greatest_id
from tidemark.operators.mapping import clean_rows
from tidemark.operators.store import append_rows, list_children, write_tables
from tidemark.operators.totals import Invariant, Measure, control_totals, direct_numeric_columns, evaluate_invariants
from tidemark.operators.validate import SUMMARY_COLUMNS, diff_spec, validate
from tidemark.plans import registry as reg
from tidemark.plans.spec import Mapping
from tidemark.session import Tables, table_store

PREVIEW_LIMIT = 25

VALIDATION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("validation_id", T.LongType()),
        T.StructField("mapping_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("expected_rows", T.LongType()),
        T.StructField("actual_rows", T.LongType()),
        T.StructField("matched", T.LongType()),
        T.StructField("missing", T.LongType()),
        T.StructField("orphans", T.LongType()),
        T.StructField("duplicate_keys", T.LongType()),
        T.StructField("mismatches", T.LongType()),
        T.StructField("derivation_errors", T.LongType()),
        T.StructField("failed_aggregates", T.LongType()),
        T.StructField("evidence_path", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)


def _transaction_pairs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, D.DiffSpec, T.StructType]:
    actual = Tables(spark, tables_dir)("txn_target")
    spec = diff_spec(reg.TRANSACTIONS_TO_PROD, reg.TXN_TARGET, reg.TXN_COMPARED)
    expected = clean_rows(map_transactions(spark, tables_dir))
    return D.pair_rows(expected, actual, spec), spec, actual.schema


def transaction_diff_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger key: expected and actual counts and how they pair."""
    actual = Tables(spark, tables_dir)("txn_target")
    expected = clean_rows(map_transactions(spark, tables_dir))
    return D.key_counts(expected.select("source_transaction_id"), actual.select("source_transaction_id"),
                        ["source_transaction_id"])


def transaction_diff_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected ledger rows with no loaded partner."""
    paired, spec, schema = _transaction_pairs(spark, tables_dir)
    return D.missing_rows(paired, spec, schema)


def transaction_diff_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded ledger rows beyond the expected count of their key."""
    paired, spec, schema = _transaction_pairs(spark, tables_dir)
    return D.orphan_rows(paired, spec, schema)


def transaction_diff_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract keys the ledger holds more often than the extract does."""
    return transaction_diff_pairs(spark, tables_dir).where("is_duplicate").select(
        "source_transaction_id", "expected_count", "actual_count"
    )


def transaction_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    paired, spec, schema = _transaction_pairs(spark, tables_dir)
    return D.mismatches(paired, spec, schema).select(
        "_src_file", "_src_row", "transaction_id", "key_text", "column_name", "expected", "actual"
    )


def transaction_diff_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every differing compared cell between paired expected and loaded ledger rows."""
    return transaction_mismatches(spark, tables_dir)


def holder_diff_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every differing compared cell between paired expected and loaded shareholders."""
    actual = Tables(spark, tables_dir)("holder_target")
    spec = diff_spec(reg.HOLDERS_TO_PROD, reg.HOLDER_TARGET, reg.HOLDER_COMPARED)
    expected = clean_rows(map_holders(spark, tables_dir))
    paired = D.pair_rows(expected, actual, spec)
    return D.mismatches(paired, spec, actual.schema).select(
        "shareholder_id", "_src_file", "_src_row", "column_name", "expected", "actual"
    )


def capped_mismatch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 25 ledger mismatches in a fixed order, with the count of those not shown."""
    mm = transaction_mismatches(spark, tables_dir).checkpoint()  # read for the preview and for the count
    order = ["key_text", "column_name", "transaction_id"]
    top = mm.orderBy(*order).limit(PREVIEW_LIMIT)
    from pyspark.sql.window import Window

    # The window runs over at most 25 rows (the limited preview), never the whole table.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    total = mm.count()  # one aggregate value
    return ranked.select(
        "rank", "key_text", "column_name", "transaction_id", "expected", "actual",
        F.lit(max(total - PREVIEW_LIMIT, 0)).cast("bigint").alias("not_shown"),
    )


def render_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded transactions' keys and values as canonical report text."""
    txn = Tables(spark, tables_dir)("txn_target")
    schema = txn.schema
    return txn.select(
        "transaction_id",
        render_key([(k, F.col(k), schema[k].dataType) for k in ("source_transaction_id", "transaction_type")]).alias(
            "key_text"
        ),
        render_value(F.col("units"), schema["units"].dataType).alias("units_text"),
        render_value(F.col("transaction_date"), T.DateType()).alias("date_text"),
    )


def control_totals_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived against loaded ledger totals: row count and sum of units."""
    expected = clean_rows(map_transactions(spark, tables_dir))
    actual = Tables(spark, tables_dir)("txn_target")
    return control_totals(expected, actual, direct_numeric_columns(reg.TRANSACTIONS_TO_PROD, reg.TXN_TARGET), 4)


def control_totals_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived against loaded company totals: row count and sum of shares outstanding."""
    expected = clean_rows(map_companies(spark, tables_dir))
    actual = Tables(spark, tables_dir)("company_target")
    return control_totals(expected, actual, direct_numeric_columns(reg.COMPANIES_TO_PROD, reg.COMPANY_TARGET), 0)


def declared_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry's declared cross-table invariants."""
    tables = Tables(spark, tables_dir)
    invariants = reg.registry_invariants()
    names = {m.table for inv in invariants for m in (inv.left, inv.right)}
    return evaluate_invariants(invariants, {n: tables(n) for n in names}, 4)


def validation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per validation ever run over these tables."""
    return read_validation_log(spark, table_store(spark, tables_dir))


def read_validation_log(spark: SparkSession, store: str) -> DataFrame:
    history = f"{store}/validation_runs"
    if not list_children(spark, history):
        return spark.createDataFrame([], VALIDATION_LOG_SCHEMA)
    return spark.read.schema(VALIDATION_LOG_SCHEMA).parquet(history)


def keep_validation(store: str, mapping: Mapping, derived: DataFrame, actual: DataFrame,
                    invariants: DataFrame | None = None, gate_on_aggregates: bool = True,
                    derived_is_cheap: bool = False) -> DataFrame:
    """Validate the rows ``actual`` of a target against the mapped rows of its extract.

    Keeps the evidence and a log row in ``store`` and returns the summary.
    """
    spark = actual.sparkSession
    started = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    verdict = validate(derived, actual, mapping, reg.CONTRACTS[mapping.target], reg.COMPARED[mapping.target],
                       invariants=invariants, gate_on_aggregates=gate_on_aggregates, mapped_is_cheap=derived_is_cheap)
    folder = f"{store}/evidence/{mapping.name}-{uuid.uuid4().hex[:12]}"
    evidence = write_tables(verdict.evidence(), folder)
    summary = spark.read.parquet(evidence["summary"])
    row = summary.first().asDict()
    row.update(validation_id=greatest_id(read_validation_log(spark, store), "validation_id") + 1,
               mapping_name=mapping.name, evidence_path=folder, started_at=started,
               finished_at=dt.datetime.now(dt.UTC).replace(tzinfo=None))
    append_rows(spark, f"{store}/validation_runs", [row], VALIDATION_LOG_SCHEMA)
    return summary


def _validated(spark: SparkSession, tables_dir: str, mapping: Mapping, actual: str,
               invariants: DataFrame | None = None, gate_on_aggregates: bool = True) -> DataFrame:
    """Validate the given table ``actual`` against its given extract."""
    return keep_validation(table_store(spark, tables_dir), mapping, mapped(spark, tables_dir, mapping),
                           Tables(spark, tables_dir)(actual), invariants, gate_on_aggregates)


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the ledger against its extract: diff, derivation errors, totals, invariants."""
    return _validated(spark, tables_dir, reg.TRANSACTIONS_TO_PROD, "txn_target",
                      declared_invariants(spark, tables_dir))


def validate_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate loaded shareholders against the extract on holder reference number."""
    return _validated(spark, tables_dir, reg.HOLDERS_TO_PROD, "holder_target", gate_on_aggregates=False).drop("failed_aggregates")


def validate_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate loaded companies against the extract on ISIN."""
    return _validated(spark, tables_dir, reg.COMPANIES_TO_PROD, "company_target", gate_on_aggregates=False).drop("failed_aggregates")


def validate_corporate_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate loaded corporate actions against the extract on action code, with control totals."""
    return _validated(spark, tables_dir, reg.ACTIONS_TO_PROD, "corporate_actions_target")


def validate_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate loaded holdings against the snapshot on company and shareholder.

    Besides the control totals, all units held must equal all shares outstanding.
    """
    tables = Tables(spark, tables_dir)
    held, issued = Measure("holdings_target", "SUM", "units"), Measure("company_target", "SUM", "shares_outstanding")
    outstanding = evaluate_invariants(
        (Invariant("holdings_vs_outstanding", held, issued),), {m.table: tables(m.table) for m in (held, issued)}, 4)
    return _validated(spark, tables_dir, reg.HOLDINGS_TO_PROD, "holdings_target", outstanding)


def validate_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate all five targets in load order, whatever earlier ones found; one row for each."""
    verdicts = (validate_companies, validate_holders, validate_corporate_actions, validate_transactions,
                validate_holdings)
    steps = [
        check(spark, tables_dir).select(F.lit(step).alias("step"), F.lit(mapping.name).alias("mapping_name"), "*")
        for step, (mapping, check) in enumerate(zip(reg.CHAIN, verdicts, strict=True), start=1)
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), steps)
    return rows.select("step", "mapping_name", *SUMMARY_COLUMNS)


def column_coverage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger column's validation role, NULL count and mismatch count."""
    from tidemark.operators.validate import column_coverage

    actual = Tables(spark, tables_dir)("txn_target")
    paired, spec, _ = _transaction_pairs(spark, tables_dir)
    return column_coverage(actual, reg.TXN_TARGET, reg.TRANSACTIONS_TO_PROD, D.mismatch_counts(paired, spec))


# Reference SQL (DuckDB dialect) stating what render_keys returns.
RENDER_KEYS_SQL = r"""
SELECT transaction_id,
       'source_transaction_id=' || coalesce(source_transaction_id, '(null)') || ' | transaction_type='
         || coalesce(transaction_type, '(null)') AS key_text,
       coalesce(regexp_replace(regexp_replace(CAST(units AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', ''),
                '(null)') AS units_text,
       coalesce(strftime(transaction_date, '%Y-%m-%d'), '(null)') AS date_text
FROM txn_target
"""
