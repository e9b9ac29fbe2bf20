"""Whole migrations into new targets, each load validated as soon as it is done.

Both jobs start from empty targets in a folder of their own. What they log and keep (ingests, loads,
validations, rejects and evidence) goes to the lasting store of the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.loading import open_run_log
from tidemark.jobs.reconcile import keep_validation
from tidemark.jobs.staging import stage_landed_lines
from tidemark.operators.load import RunResult, load
from tidemark.operators.store import TargetTable
from tidemark.plans import registry as reg
from tidemark.plans.spec import Lookup, Mapping
from tidemark.session import Tables, new_workspace, table_store

# Landed files of one extract share a name prefix. They name no issuer, so parents are company 1.
LANDED_EXTRACTS = (
    ("COMPANY_STATIC_", reg.COMPANIES_TO_PROD),
    ("SHAREHOLDERS_", reg.for_issuer(reg.HOLDERS_TO_PROD, 1)),
    ("CORPORATE_ACTIONS_", reg.for_issuer(reg.ACTIONS_TO_PROD, 1)),
)
# Companies and shareholders are judged by their rows alone, the others by their control totals too.
JUDGED_BY_ROWS = ("company_target", "holder_target")


class NewTargets:
    """Targets that start empty, and one step of a migration into them: load, then validate what was loaded."""

    def __init__(self, spark: SparkSession, tables_dir: str, label: str):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.store = table_store(spark, tables_dir)
        self.root = new_workspace(spark, label)

    def __getitem__(self, name: str) -> TargetTable:
        return TargetTable(self.spark, f"{self.root}/{name}", reg.CONTRACTS[name])

    def load(self, stage: DataFrame, mapping: Mapping, set_aside: bool = False) -> tuple[RunResult, DataFrame]:
        """The outcome of the load and the summary of the validation that followed it."""
        names = {rule.table for rule in mapping.rules if isinstance(rule, Lookup)}
        lookups = {name: self[name].read() if name in reg.CONTRACTS else self.tables(name) for name in names}
        target = self[mapping.target]
        result = load(self.spark, stage, mapping, reg.CONTRACTS[mapping.target], lookups, target, self.store,
                      log=open_run_log(self.spark, self.tables, self.store), set_aside=set_aside)
        summary = keep_validation(self.store, mapping, result.mapped, target.read(),
                                  gate_on_aggregates=mapping.target not in JUDGED_BY_ROWS, derived_is_cheap=True)
        return result, summary


def migrate_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take landed files the whole way: stage them, load each extract all or nothing, validate each target.

    Every step runs, whatever earlier ones came to; one row for each. Corrupt records are not staged.
    """
    staged, _ = stage_landed_lines(spark, tables_dir)
    targets = NewTargets(spark, tables_dir, "landed-files")
    extract = reduce(lambda rest, e: F.when(F.col("file_name").startswith(e[0]), e[0]).otherwise(rest), LANDED_EXTRACTS, F.lit(None))
    landed = targets.tables("landing_lines").select("file_name").distinct().join(staged.per_file(), "file_name", "left")
    counts = landed.groupBy(extract.alias("extract")).agg(F.count("*").alias("files"), F.coalesce(F.sum("corrupt_rows"), F.lit(0)).alias("corrupt_rows"))
    of_extract = {r["extract"]: (r["files"], r["corrupt_rows"]) for r in counts.collect()}
    rows = []
    for step, (prefix, mapping) in enumerate(LANDED_EXTRACTS, start=1):
        files, corrupt = of_extract.get(prefix, (0, 0))
        result, summary = targets.load(staged.wide(prefix, sorted(mapping.source_columns_read())), mapping)
        found = summary.first()
        rows.append((step, mapping.name, files, result.source_rows, corrupt, result.failed_rows, result.status,
                     result.loaded_rows, found["missing"], found["status"]))
    return spark.createDataFrame(
        rows, "step int, mapping_name string, files long, staged_rows long, corrupt_rows long, failed_rows long,"
        " load_status string, loaded_rows long, missing long, validation_status string")


def register_by_company(targets: NewTargets) -> DataFrame:
    """Each loaded company with the rows that hang on it, and its units against its shares outstanding."""
    companies = targets["company_target"].read().select("company_id", "isin", "shares_outstanding")
    children = (("holder_target", "holders", None), ("corporate_actions", "actions", None),
                ("txn_target", "transactions", "ledger"), ("holdings", "positions", "holdings"))
    for name, count, units in children:
        sums = [F.sum("units").cast("decimal(30,4)").alias(f"{units}_units")] if units else []
        own = targets[name].read().groupBy("company_id").agg(F.count("*").alias(count), *sums)
        companies = companies.join(own, "company_id", "left").fillna(0, [count])
    variance = lambda units: (F.col(f"{units}_units") - F.col("shares_outstanding").cast("decimal(30,4)")).cast("decimal(31,4)").alias(f"{units}_variance")
    return companies.select("company_id", "isin", "shares_outstanding", "holders", "actions", "transactions", "positions",
                            "ledger_units", "holdings_units", variance("ledger"), variance("holdings"))


def rehearse_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole migration into new targets, with failing rows set aside instead of stopping their load.

    Children resolve their parents among the rows loaded here. Every target is validated as loaded.
    Returns what the migration would leave of each company's register.
    """
    targets = NewTargets(spark, tables_dir, "rehearsal")
    for mapping in reg.CHAIN:
        targets.load(targets.tables(mapping.source), mapping, set_aside=True)
    return register_by_company(targets)
