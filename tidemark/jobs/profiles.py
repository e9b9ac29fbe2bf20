"""Profiles and reports over staged extracts, loaded targets and the run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import sql_clean
from tidemark.jobs.mapping import map_holdings, map_transactions
from tidemark.operators import profile as P
from tidemark.operators.mapping import clean_rows
from tidemark.operators.rows import side_by_side
from tidemark.plans import registry as reg
from tidemark.session import Tables

HOLDER_KEY_CANDIDATES = (("holder_reference_number",), ("shareholder_name",), ("company_id", "shareholder_name"))
HOLDER_CODED_COLUMNS = ("holder_type", "holder_status", "communication_preference", "holder_category",
                        "residency_country", "currency")
DEFAULT_AS_OF = dt.date(2020, 12, 31)
UNITS_TOTAL = T.DecimalType(30, 4)
UNITS_VARIANCE = T.DecimalType(31, 4)


def candidate_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness of candidate business keys of the loaded shareholder table."""
    return P.key_uniqueness(Tables(spark, tables_dir)("holder_target"), HOLDER_KEY_CANDIDATES)


def staged_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged transaction ids (exactly as staged) held by more than one row."""
    return P.repeated_values(Tables(spark, tables_dir)("txn_stage"), "txn_id")


def code_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 40 sorted distinct non-blank holder types, to draft a value map."""
    return P.code_domain(Tables(spark, tables_dir)("holder_stage"), "holder_type", 40)


def code_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw value of each coded shareholder column."""
    return P.code_frequency(Tables(spark, tables_dir)("holder_stage"), HOLDER_CODED_COLUMNS)


def value_map_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shareholder value maps against the codes present in the extract."""
    return P.value_map_drift(spark, Tables(spark, tables_dir)("holder_stage"), reg.HOLDER_CODE_MAPS)


def discard_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank values left behind in staged shareholder columns no rule reads."""
    stage = Tables(spark, tables_dir)("holder_stage")
    discarded = reg.HOLDERS_TO_PROD.discarded_columns(stage.columns)
    return P.non_blank_counts(stage, discarded)


def latest_run_per_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest load run of each mapping."""
    runs = Tables(spark, tables_dir)("load_runs")
    cols = ["mapping_name", "run_id", "status", "source_rows", "inserted_rows", "failed_rows", "finished_at"]
    return P.latest_per_key(runs, "mapping_name", "run_id", cols)


def run_outcomes_by_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load history per mapping: runs, passes, failures, rows and the last finish."""
    runs = Tables(spark, tables_dir)("load_runs")
    return runs.groupBy("mapping_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
        F.sum("inserted_rows").cast("bigint").alias("inserted_rows"),
        F.sum("failed_rows").cast("bigint").alias("failed_rows"),
        F.max("finished_at").alias("last_finished"),
    )


def key_resolution_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded transactions with holder names and company tickers resolved from their ids."""
    tables = Tables(spark, tables_dir)
    txn = tables("txn_target")
    holders = tables("holder_target").select(F.col("shareholder_id").alias("__hid"), "shareholder_name")
    companies = tables("company_target").select(F.col("company_id").alias("__cid"), "ticker")
    return (
        txn.join(holders, txn["shareholder_id"] == holders["__hid"], "left")
        .join(companies, txn["company_id"] == companies["__cid"], "left")
        .select("transaction_id", "source_transaction_id", "shareholder_name", "ticker", "transaction_type",
                "units", "transaction_date")
    )


def key_resolution_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded shareholders with country and currency ids resolved to their codes."""
    tables = Tables(spark, tables_dir)
    holders = tables("holder_target")
    country = tables("ref_country").select(F.col("country_id").alias("__country"), F.col("country_code").alias("residency"))
    currency = tables("ref_currency").select(F.col("currency_id").alias("__currency"), "currency_code")
    return (
        holders.join(country, holders["residency_country_id"] == country["__country"], "left")
        .join(currency, holders["currency_id"] == currency["__currency"], "left")
        .select("shareholder_id", "shareholder_name", "residency", "currency_code", "shareholder_status",
                "holder_category")
    )


def snapshot_vs_outstanding_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded company: holdings snapshot units against declared shares outstanding."""
    companies = Tables(spark, tables_dir)("company_target").select("company_id", "company_name", "shares_outstanding")
    children = clean_rows(map_holdings(spark, tables_dir)).select("company_id", "units")
    return P.children_total(companies, children, "company_id", "units", "shares_outstanding")


def ledger_vs_outstanding_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded company: ledger units against declared shares outstanding."""
    tables = Tables(spark, tables_dir)
    companies = tables("company_target").select("company_id", "company_name", "shares_outstanding")
    children = tables("txn_target").select("company_id", "units")
    return P.children_total(companies, children, "company_id", "units", "shares_outstanding")


def ledger_vs_snapshot_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total ledger units against total clean snapshot units."""
    ledger = Tables(spark, tables_dir)("txn_target").agg(F.sum("units").cast(UNITS_TOTAL).alias("transaction_units"))
    snapshot = clean_rows(map_holdings(spark, tables_dir)).agg(
        F.sum("units").cast(UNITS_TOTAL).alias("holdings_units")
    )
    both = side_by_side(ledger, snapshot)
    return both.select(
        "transaction_units",
        "holdings_units",
        (F.col("transaction_units") - F.col("holdings_units")).cast(UNITS_VARIANCE).alias("variance"),
    )


def ledger_vs_snapshot_by_holder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder's net extract transaction units against the snapshot extract's units."""
    ledger = (
        clean_rows(map_transactions(spark, tables_dir))
        .where(F.col("shareholder_id").isNotNull())
        .groupBy("shareholder_id")
        .agg(F.sum("units").cast(UNITS_TOTAL).alias("ledger_units"), F.lit(True).alias("__l"))
    )
    snapshot = (
        clean_rows(map_holdings(spark, tables_dir))
        .where(F.col("shareholder_id").isNotNull())
        .groupBy(F.col("shareholder_id").alias("__sid"))
        .agg(F.sum("units").cast(UNITS_TOTAL).alias("snapshot_units"), F.lit(True).alias("__s"))
    )
    joined = ledger.join(snapshot, ledger["shareholder_id"] == snapshot["__sid"], "full_outer")
    variance = (F.coalesce("ledger_units", F.lit(0)) - F.coalesce("snapshot_units", F.lit(0))).cast(UNITS_VARIANCE)
    return joined.select(
        F.coalesce("shareholder_id", "__sid").alias("shareholder_id"),
        "ledger_units",
        "snapshot_units",
        variance.alias("variance"),
        F.when(F.col("__l").isNull(), F.lit("snapshot_only"))
        .when(F.col("__s").isNull(), F.lit("ledger_only"))
        .when(variance == 0, F.lit("agree"))
        .otherwise(F.lit("differ"))
        .alias("state"),
    )


def reconstruct_holdings(txn: DataFrame, as_of: dt.date) -> DataFrame:
    """Each (company, holder) position from the ledger as of a date; zero positions left out."""
    rows = txn.where(F.col("transaction_date").isNotNull() & (F.col("transaction_date") <= F.lit(as_of)))
    return (
        rows.groupBy("company_id", "shareholder_id")
        .agg(
            F.sum("units").cast(UNITS_TOTAL).alias("units"),
            F.count(F.lit(1)).alias("transactions"),
            F.max("transaction_date").alias("last_date"),
        )
        .where(F.col("units") != 0)
    )


def reconstruct_holdings_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reconstruct_holdings(Tables(spark, tables_dir)("txn_target"), as_of)


def overdrawn(txn: DataFrame) -> DataFrame:
    """Positions whose balance was ever below zero at the end of a day, with the lowest balance and its first day.

    Transactions are summed per day first, so the running balance of a position takes one row per day.
    """
    keys = ["company_id", "shareholder_id"]
    daily = txn.dropna(subset=[*keys, "transaction_date"]).groupBy(*keys, "transaction_date").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast(UNITS_TOTAL).alias("units"))
    balance = F.sum("units").over(Window.partitionBy(*keys).orderBy("transaction_date")).cast(UNITS_TOTAL)
    return (
        daily.withColumn("balance", balance).groupBy(*keys)
        .agg(
            F.min(F.when(F.col("balance") < 0, F.col("transaction_date"))).alias("first_below"),
            F.min(F.struct("balance", "transaction_date")).alias("lowest"),
            F.max_by("balance", "transaction_date").alias("final_balance"),
        )
        .where(F.col("first_below").isNotNull())
        .select(*keys, "first_below", F.col("lowest.balance").alias("lowest_balance"),
                F.col("lowest.transaction_date").alias("lowest_on"), "final_balance")
    )


def overdrawn_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders whose balance in the loaded ledger ever falls below zero."""
    return overdrawn(Tables(spark, tables_dir)("txn_target"))


def unresolved_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded ledger rows whose foreign keys are NULL, with the total."""
    return Tables(spark, tables_dir)("txn_target").agg(
        F.count_if(F.col("company_id").isNull()).alias("null_company_id"),
        F.count_if(F.col("shareholder_id").isNull()).alias("null_shareholder_id"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def totals_by_transaction_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded transactions and their units per transaction type."""
    return Tables(spark, tables_dir)("txn_target").groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("units").cast(UNITS_TOTAL).alias("total_units")
    )


def _counts(tables: Tables, names) -> DataFrame:
    return side_by_side(*[tables(n).agg(F.count(F.lit(1)).alias(n)) for n in names])


def staging_vs_target_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged against loaded row counts for each extract and its target."""
    pairs = (("companies", "company_stage", "company_target"), ("holders", "holder_stage", "holder_target"),
             ("transactions", "txn_stage", "txn_target"))
    counts = _counts(Tables(spark, tables_dir), [n for _, s, t in pairs for n in (s, t)])
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("pair"), F.col(s).alias("staging_rows"), F.col(t).alias("production_rows"))
        for p, s, t in pairs
    ])))
    return rows.withColumn("difference", F.col("staging_rows") - F.col("production_rows"))


def chain_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each loaded table of the chain, in load order."""
    names = ("company_target", "holder_target", "txn_target")
    counts = _counts(Tables(spark, tables_dir), names)
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("load_order"), F.lit(n).alias("table_name"), F.col(n).alias("row_count"))
        for i, n in enumerate(names, 1)
    ])))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the queries above return; tests compare the Spark jobs with it.

UNRESOLVED_KEY_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE company_id IS NULL) AS null_company_id,
       count(*) FILTER (WHERE shareholder_id IS NULL) AS null_shareholder_id,
       count(*) AS total_rows
FROM txn_target
"""

TOTALS_BY_TRANSACTION_TYPE_SQL = """
SELECT transaction_type, count(*) AS txn_count, CAST(sum(units) AS DECIMAL(30,4)) AS total_units
FROM txn_target GROUP BY transaction_type
"""

CHAIN_CENSUS_SQL = """
SELECT 1 AS load_order, 'company_target' AS table_name, count(*) AS row_count FROM company_target
UNION ALL SELECT 2, 'holder_target', count(*) FROM holder_target
UNION ALL SELECT 3, 'txn_target', count(*) FROM txn_target
"""

STAGING_VS_TARGET_COUNTS_SQL = """
SELECT pair, s AS staging_rows, p AS production_rows, s - p AS difference FROM (
  SELECT 'companies' AS pair, (SELECT count(*) FROM company_stage) AS s, (SELECT count(*) FROM company_target) AS p
  UNION ALL SELECT 'holders', (SELECT count(*) FROM holder_stage), (SELECT count(*) FROM holder_target)
  UNION ALL SELECT 'transactions', (SELECT count(*) FROM txn_stage), (SELECT count(*) FROM txn_target))
"""

CANDIDATE_KEY_COUNTS_SQL = """
WITH g AS (
  SELECT 'holder_reference_number' AS candidate, count(*) AS n FROM holder_target GROUP BY holder_reference_number
  UNION ALL SELECT 'shareholder_name', count(*) FROM holder_target GROUP BY shareholder_name
  UNION ALL SELECT 'company_id, shareholder_name', count(*) FROM holder_target GROUP BY company_id, shareholder_name)
SELECT candidate, count(*) FILTER (WHERE n > 1) AS duplicate_values,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_in_duplicates,
       count(*) FILTER (WHERE n > 1) = 0 AS "unique"
FROM g GROUP BY candidate
"""

STAGED_KEY_DUPLICATES_SQL = """
SELECT txn_id, count(*) AS row_count, count(DISTINCT _src_file) AS distinct_files
FROM txn_stage GROUP BY txn_id HAVING count(*) >= 2
"""

CODE_DOMAIN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position, value FROM (
  SELECT DISTINCT holder_type AS value FROM holder_stage WHERE {sql_clean('holder_type')} IS NOT NULL
  ORDER BY value LIMIT 40)
"""

CODE_FREQUENCY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM holder_stage GROUP BY {c}"
    for c in HOLDER_CODED_COLUMNS
)

DISCARD_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {sql_clean(c)} IS NOT NULL) AS non_blank, "
    f"count(*) AS total_rows FROM holder_stage"
    for c in ("holder_id", "drp_flag", "initial_allocation_flag", "holder_id_2")
)

LATEST_RUN_PER_MAPPING_SQL = """
SELECT mapping_name, run_id, status, source_rows, inserted_rows, failed_rows, finished_at
FROM load_runs QUALIFY row_number() OVER (PARTITION BY mapping_name ORDER BY run_id DESC) = 1
"""

RUN_OUTCOMES_BY_MAPPING_SQL = """
SELECT mapping_name, count(*) AS runs, count(*) FILTER (WHERE status = 'PASS') AS passed,
       count(*) FILTER (WHERE status = 'FAIL') AS failed, sum(inserted_rows)::BIGINT AS inserted_rows,
       sum(failed_rows)::BIGINT AS failed_rows, max(finished_at) AS last_finished
FROM load_runs GROUP BY mapping_name
"""

KEY_RESOLUTION_TRANSACTIONS_SQL = """
SELECT t.transaction_id, t.source_transaction_id, h.shareholder_name, c.ticker, t.transaction_type, t.units,
       t.transaction_date
FROM txn_target t LEFT JOIN holder_target h ON t.shareholder_id = h.shareholder_id
LEFT JOIN company_target c ON t.company_id = c.company_id
"""

KEY_RESOLUTION_HOLDERS_SQL = """
SELECT h.shareholder_id, h.shareholder_name, r.country_code AS residency, c.currency_code,
       h.shareholder_status, h.holder_category
FROM holder_target h LEFT JOIN ref_country r ON h.residency_country_id = r.country_id
LEFT JOIN ref_currency c ON h.currency_id = c.currency_id
"""

LEDGER_VS_OUTSTANDING_BY_COMPANY_SQL = """
SELECT c.company_id, c.company_name, c.shares_outstanding, CAST(t.u AS DECIMAL(30,4)) AS migrated_units,
       CAST(t.u - c.shares_outstanding AS DECIMAL(31,4)) AS variance
FROM company_target c LEFT JOIN (SELECT company_id, sum(units) AS u FROM txn_target GROUP BY company_id) t
  ON c.company_id = t.company_id
"""

RECONSTRUCT_HOLDINGS_AS_OF_SQL = """
SELECT company_id, shareholder_id, CAST(sum(units) AS DECIMAL(30,4)) AS units, count(*) AS transactions,
       max(transaction_date) AS last_date
FROM txn_target WHERE transaction_date <= DATE '2020-12-31'
GROUP BY company_id, shareholder_id HAVING sum(units) <> 0
"""

OVERDRAWN_POSITIONS_SQL = """
WITH days AS (
  SELECT company_id, shareholder_id, transaction_date AS day, coalesce(sum(units), 0) AS units FROM txn_target
  WHERE company_id IS NOT NULL AND shareholder_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
), balances AS (
  SELECT *, sum(units) OVER (PARTITION BY company_id, shareholder_id ORDER BY day) AS balance FROM days
)
SELECT company_id, shareholder_id, min(day) FILTER (balance < 0) AS first_below,
       CAST(min(balance) AS DECIMAL(30,4)) AS lowest_balance, arg_min(day, (balance, day)) AS lowest_on,
       CAST(sum(units) AS DECIMAL(30,4)) AS final_balance
FROM balances GROUP BY company_id, shareholder_id HAVING min(balance) < 0
"""

VALUE_MAP_DRIFT_SQL = """
WITH batch AS ({batch}),
maps AS (SELECT * FROM (VALUES {maps}) AS m(m_column, m_code, target_code))
SELECT coalesce(b.column_name, m.m_column) AS column_name, coalesce(b.code, m.m_code) AS code,
       CASE WHEN b.code IS NULL THEN 'absent' WHEN m.m_code IS NULL THEN 'new' ELSE 'mapped' END AS state,
       coalesce(b.row_count, 0) AS row_count, m.target_code
FROM batch b FULL OUTER JOIN maps m ON b.column_name = m.m_column AND b.code = m.m_code
""".format(
    batch=" UNION ALL ".join(
        f"SELECT '{c}' AS column_name, upper({sql_clean(c)}) AS code, count(*) AS row_count FROM holder_stage "
        f"WHERE {sql_clean(c)} IS NOT NULL GROUP BY 2"
        for c, _ in reg.HOLDER_CODE_MAPS
    ),
    maps=", ".join(f"('{c}', '{k}', '{v}')" for c, pairs in reg.HOLDER_CODE_MAPS for k, v in pairs),
)

DECLARED_INVARIANTS_SQL = """
WITH v AS (SELECT
  (SELECT CAST(sum(units) AS DECIMAL(38,4)) FROM txn_target) AS txn_units,
  (SELECT CAST(sum(shares_outstanding) AS DECIMAL(38,4)) FROM company_target) AS company_shares,
  (SELECT CAST(count(*) AS DECIMAL(38,4)) FROM holder_target) AS holders,
  (SELECT CAST(count(*) AS DECIMAL(38,4)) FROM holder_stage) AS staged_holders,
  (SELECT CAST(count(*) AS DECIMAL(38,4)) FROM txn_target) AS txns,
  (SELECT CAST(count(*) AS DECIMAL(38,4)) FROM txn_stage) AS staged_txns,
  (SELECT CASE WHEN count(*) = 1 THEN CAST(max(shares_outstanding) AS DECIMAL(38,4)) END FROM company_target) AS single),
c AS (
  SELECT 'ledger_vs_outstanding' AS check_label, txn_units AS l, company_shares AS r FROM v
  UNION ALL SELECT 'holders_loaded', holders, staged_holders FROM v
  UNION ALL SELECT 'transactions_loaded', txns, staged_txns FROM v
  UNION ALL SELECT 'single_company', single, txn_units FROM v)
SELECT check_label, l AS left_value, r AS right_value, CAST(l - r AS DECIMAL(38,4)) AS variance,
       CAST(0 AS DECIMAL(38,4)) AS tolerance, coalesce(abs(l - r) <= 0, false) AS passed
FROM c
"""
