"""Loading jobs: the five registry loads, the whole chain, and id issuing.

A target consists of the table given (the content an earlier migration left),
read where it lies, and of the runs loaded since, which are kept in the lasting
store of those tables. A load writes only its own run there, all or nothing;
loading an extract again appends it again. All runs share one log.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import clean_text
from tidemark.jobs.mapping import lookup_tables, map_transactions
from tidemark.operators.load import (
    RunLog,
    RunResult,
    greatest_id,
    load,
    refused_rows,
    results_frame,
    with_surrogate_ids,
)
from tidemark.operators.mapping import apply_mapping, clean_rows, reject_rows
from tidemark.operators.store import TargetTable, commit_folder, path_exists
from tidemark.plans import registry as reg
from tidemark.plans.spec import Lookup, Mapping, ValueMap
from tidemark.session import Tables, new_workspace, table_store

REFERENCE_TABLES = ("ref_currency", "ref_country")


def table_if_any(spark: SparkSession, tables: Tables, name: str) -> DataFrame | None:
    return tables(name) if path_exists(spark, tables.path(name)) else None


def open_target(spark: SparkSession, tables: Tables, store: str, name: str) -> TargetTable:
    """A target whose runs lie in ``store``; rows of the given table, if there is one, are read in place."""
    return TargetTable(spark, f"{store}/{name}", reg.CONTRACTS[name], table_if_any(spark, tables, name))


def open_run_log(spark: SparkSession, tables: Tables, store: str) -> RunLog:
    """The log of all runs over these tables, carrying on the table ``load_runs`` if there is one."""
    return RunLog(spark, f"{store}/load_runs", table_if_any(spark, tables, "load_runs"))


def current_lookups(spark: SparkSession, tables: Tables, store: str, mapping: Mapping) -> dict[str, DataFrame]:
    """The tables that a mapping looks keys up in; targets as they stand now, with the runs in ``store``."""
    return {
        rule.table: open_target(spark, tables, store, rule.table).read() if rule.table in reg.CONTRACTS
        else tables(rule.table)
        for rule in mapping.rules if isinstance(rule, Lookup)
    }


def run_load(spark: SparkSession, tables: Tables, store: str, mapping: Mapping,
             lookups: dict[str, DataFrame] | None = None) -> RunResult:
    """Run one registry load, by default with lookups into the targets as they stand now."""
    lookups = current_lookups(spark, tables, store, mapping) if lookups is None else lookups
    return load(spark, tables(mapping.source), mapping, reg.CONTRACTS[mapping.target], lookups,
                open_target(spark, tables, store, mapping.target), store, log=open_run_log(spark, tables, store))


def _single_load(spark: SparkSession, tables_dir: str, mapping: Mapping) -> DataFrame:
    """One load with the same lookups as the mapping job of that extract, so both judge a row alike."""
    tables = Tables(spark, tables_dir)
    result = run_load(spark, tables, table_store(spark, tables_dir), mapping, lookup_tables(tables, mapping))
    return results_frame(spark, [result])


def load_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the company extract into the company target all or nothing."""
    return _single_load(spark, tables_dir, reg.COMPANIES_TO_PROD)


def load_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the shareholder extract into the holder target all or nothing."""
    return _single_load(spark, tables_dir, reg.HOLDERS_TO_PROD)


def load_corporate_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load corporate actions into the corporate-actions target all or nothing."""
    return _single_load(spark, tables_dir, reg.ACTIONS_TO_PROD)


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the transaction extract into the ledger all or nothing."""
    return _single_load(spark, tables_dir, reg.TRANSACTIONS_TO_PROD)


def load_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the holdings snapshot into the holdings target all or nothing."""
    return _single_load(spark, tables_dir, reg.HOLDINGS_TO_PROD)


def migrate(spark: SparkSession, tables_dir: str, chain: tuple[Mapping, ...] = reg.CHAIN) -> list[RunResult]:
    """Run loads in order; later lookups see rows earlier steps appended. Every step runs."""
    tables, store = Tables(spark, tables_dir), table_store(spark, tables_dir)
    return [run_load(spark, tables, store, mapping) for mapping in chain]


def migrate_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five registry loads in dependency order, one outcome row per step."""
    results = migrate(spark, tables_dir)
    frame = results_frame(spark, results)
    steps = spark.createDataFrame([(i, r.mapping_name) for i, r in enumerate(results, 1)], "step int, name string")
    return steps.join(frame, steps["name"] == frame["mapping_name"]).select(
        "step", "mapping_name", "status", "exit_code", "source_rows", "would_load", "failed_rows", "loaded_rows"
    ).orderBy("step")


def migration_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole chain and give the rows it appended to the run log, first errors included."""
    results = migrate(spark, tables_dir)
    log = open_run_log(spark, Tables(spark, tables_dir), table_store(spark, tables_dir))
    return log.read_runs([r.run_key for r in results]).drop("message")


def with_null_fallbacks(mapping: Mapping) -> Mapping:
    """The mapping with NULL for every code or lookup key that has no match, instead of an error."""
    return replace(mapping, rules=tuple(
        replace(rule, allow_unmapped=True, default=None) if isinstance(rule, (Lookup, ValueMap)) else rule
        for rule in mapping.rules
    ))


def revise_and_reload_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load shareholders; if that fails, load them again with NULL for codes and keys without a match.

    Returns the rows that the target gained, none if both runs failed. The trial keeps its target, log and
    rejects in a folder of its own, so it leaves the lasting holder target alone.
    """
    tables, store = Tables(spark, tables_dir), new_workspace(spark, "revise-holders")
    result = run_load(spark, tables, store, reg.HOLDERS_TO_PROD)
    if result.status != "PASS":
        result = run_load(spark, tables, store, with_null_fallbacks(reg.HOLDERS_TO_PROD))
    target = open_target(spark, tables, store, "holder_target")
    return target.read_runs([result.run_key]) if result.status == "PASS" else target.read().limit(0)


def assign_surrogate_keys_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger ids for clean mapped transactions, after the target's greatest id, in staged order."""
    start = greatest_id(Tables(spark, tables_dir)("txn_target"), "transaction_id")
    rows = clean_rows(map_transactions(spark, tables_dir)).select("_src_file", "_src_row", "source_transaction_id")
    return with_surrogate_ids(rows, "transaction_id", start)


def unique_source_id_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped transactions that a ledger with a required, unique source id would refuse."""
    rows = clean_rows(map_transactions(spark, tables_dir)).select("_src_file", "_src_row", "source_transaction_id")
    rows = rows.checkpoint()  # read several times below, and mapped only once
    return refused_rows(rows, Tables(spark, tables_dir)("txn_target"), "source_transaction_id", "transaction_id")


def newest_versions(stage: DataFrame, key: str) -> DataFrame:
    """Of all staged rows with the same cleaned ``key``, the last in staged order; rows without one are left out."""
    row = F.max_by(F.struct(*stage.columns), F.struct("_src_file", "_src_row")).alias("row")
    return stage.groupBy(clean_text(key).alias("__key")).agg(row).where("__key is not null").select("row.*")


def merge_rows(ledger: DataFrame, newest: DataFrame, key: str, id_column: str) -> DataFrame:
    """The ledger with the rows of ``newest`` (one for each key) in place of its own rows of these keys.

    A row that replaces others keeps their smallest id. New ones get ids after the greatest, in staged order.
    """
    own = newest.select(F.col(key).alias("__key"))
    kept = ledger.join(own, F.col(key) == F.col("__key"), "left_anti")
    ids = ledger.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(id_column).alias(id_column))
    known = newest.join(ids, key, "left").checkpoint()
    replacing, new = known.where(F.col(id_column).isNotNull()), known.where(F.col(id_column).isNull()).drop(id_column)
    added = with_surrogate_ids(new, id_column, greatest_id(ledger, id_column), materialize=False)
    return reduce(DataFrame.unionByName, [df.select(*ledger.columns) for df in (kept, replacing, added)])


def merge_transaction_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the ledger up to date: the newest version of each transaction wins, and double loads go.

    A transaction whose newest version fails stays as it was. The merged ledger is published as one version, apart
    from the target that extracts are appended to; merging again changes nothing.
    """
    tables, store, run_key = Tables(spark, tables_dir), table_store(spark, tables_dir), uuid.uuid4().hex[:12]
    started = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    stage, spec = tables("txn_stage"), reg.TRANSACTIONS_TO_PROD
    # Mapped rows are narrower than staged ones, so versions are compared after the mapping.
    mapped = apply_mapping(stage, spec, reg.TXN_TARGET, lookup_tables(tables, spec), keep_columns=("txn_id",))
    newest = newest_versions(mapped, "txn_id").checkpoint()
    target = TargetTable(spark, f"{store}/merged_ledger", reg.TXN_TARGET, tables("txn_target"))
    target.replace(merge_rows(target.read(), clean_rows(newest), "source_transaction_id", "transaction_id"), run_key)

    nameless = stage.where(clean_text("txn_id").isNull()).select(
        "_src_file", "_src_row", F.lit("source_transaction_id").alias("error_column"), F.lit("constraint").alias("error_kind"),
        F.col("txn_id").alias("error_value"))
    rejects = reject_rows(newest).select(*nameless.columns).unionByName(nameless)
    folder = commit_folder(spark, rejects, f"{store}/rejects/merge_transactions/run_key={run_key}")
    failed, merged = spark.read.parquet(folder).count(), clean_rows(newest).count()
    log = open_run_log(spark, tables, store)
    log.append({"run_id": log.next_run_id(), "mapping_name": "merge_transactions", "source_rows": failed + merged,
                "inserted_rows": merged, "failed_rows": failed, "status": "PARTIAL" if failed else "PASS",
                "started_at": started, "finished_at": dt.datetime.now(dt.UTC).replace(tzinfo=None)}, run_key)
    return target.read()
