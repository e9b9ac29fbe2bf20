"""Mapping jobs: apply the registry mappings to staged extracts and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import SQL_SPACE_CLASS, clean_text, code_key, match_key, sql_clean
from tidemark.operators.lookup import resolve
from tidemark.operators.mapping import apply_mapping, check_mapping, clean_rows, reject_rows, render_template
from tidemark.plans import registry as reg
from tidemark.plans.spec import Direct, Expression, Lookup, Mapping, TargetContract
from tidemark.session import Tables

def lookup_tables(tables: Tables, mapping: Mapping) -> dict[str, DataFrame]:
    names = {r.table for r in mapping.rules if isinstance(r, Lookup)}
    return {name: tables(name) for name in names}


def mapped(spark: SparkSession, tables_dir: str, mapping: Mapping, check_constraints: bool = True) -> DataFrame:
    """Apply a registry mapping to its staged table, lookups against the given tables."""
    tables = Tables(spark, tables_dir)
    return apply_mapping(
        tables(mapping.source),
        mapping,
        reg.CONTRACTS[mapping.target],
        lookup_tables(tables, mapping),
        check_constraints=check_constraints,
    )


def map_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company extract mapped onto the company target, with each row's first error."""
    return mapped(spark, tables_dir, reg.COMPANIES_TO_PROD)


def map_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shareholder extract mapped onto the holder target."""
    return mapped(spark, tables_dir, reg.HOLDERS_TO_PROD)


def map_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction extract mapped onto the ledger target."""
    return mapped(spark, tables_dir, reg.TRANSACTIONS_TO_PROD)


def map_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdings snapshot mapped onto the holdings target."""
    return mapped(spark, tables_dir, reg.HOLDINGS_TO_PROD)


def map_corporate_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corporate actions mapped onto the corporate-actions target."""
    return mapped(spark, tables_dir, reg.ACTIONS_TO_PROD)


def lookup_shareholder_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged transaction's holder resolved to a shareholder id, misses marked."""
    tables = Tables(spark, tables_dir)
    stage = tables("txn_stage")
    joined = resolve(stage, F.col("holder"), tables("holder_target"), "shareholder_name", "shareholder_id", "lk")
    return joined.select(
        "_src_file",
        "_src_row",
        "holder",
        F.col("lk_value").alias("shareholder_id"),
        F.coalesce(F.col("lk_hit"), F.lit(False)).alias("hit"),
        F.when(F.col("lk_key").isNotNull() & F.col("lk_hit").isNull(), F.lit("lookup_miss")).alias("error"),
    )


def ambiguous_names(holders: DataFrame) -> DataFrame:
    """Names that identify more than one shareholder, and the id a lookup would choose."""
    keyed = holders.select(match_key("shareholder_name").alias("name_key"), "shareholder_id").where(
        F.col("name_key").isNotNull()
    )
    return (
        keyed.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.max("shareholder_id").alias("chosen_id"),
            F.sort_array(F.collect_list("shareholder_id")).alias("all_ids"),
        )
        .where(F.col("row_count") >= 2)
    )


def ambiguous_lookup_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ambiguous_names(Tables(spark, tables_dir)("holder_target"))


def translate_codes(stage: DataFrame, code_maps) -> DataFrame:
    """One row per staged row and coded column: raw text, target code, unmapped error."""
    stacked = stage.select(
        "_src_file",
        "_src_row",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c, _ in code_maps])
        ),
    )
    maps = F.create_map(
        *[
            x
            for column, pairs in code_maps
            for x in (F.lit(column), F.create_map(*[y for k, v in pairs for y in (F.lit(k), F.lit(v))]))
        ]
    )
    code = code_key("raw")
    table = F.element_at(maps, F.col("column_name"))
    hit = F.map_contains_key(table, code)
    return stacked.select(
        "_src_file",
        "_src_row",
        "column_name",
        "raw",
        F.when(hit, F.try_element_at(table, code)).alias("code"),
        F.when(code.isNotNull() & ~hit, F.lit("unmapped")).alias("error"),
    )


def translate_holder_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return translate_codes(Tables(spark, tables_dir)("holder_stage"), reg.HOLDER_CODE_MAPS)


def action_codes_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action codes from the template CA_{action_id}, flagged when too long for the target."""
    stage = Tables(spark, tables_dir)("action_stage")
    contract = reg.ACTION_TARGET
    rule = reg.ACTIONS_TO_PROD.rule_for("action_code")
    assert isinstance(rule, Expression)
    code = clean_text(render_template(rule))
    limit = contract.column("action_code").max_length
    return stage.select(
        "_src_file", "_src_row", code.alias("action_code"), (F.length(code) > limit).alias("too_long")
    )


def split_corporate_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route one corporate-action extract to two targets by row filters on its type."""
    stage = Tables(spark, tables_dir)("action_stage")
    routed = [
        stage.where(F.expr(m.row_filter)).select(
            F.lit(m.target).alias("target"), "_src_file", "_src_row", "action_id"
        )
        for m in (reg.DIVIDEND_EVENTS, reg.SPLIT_EVENTS)
    ]
    return routed[0].unionByName(routed[1])


# A transaction spec with planted faults, used to show the spec guard at work.
FAULTY_TRANSACTION_SPEC = Mapping(
    name="transactions_to_prod_draft",
    source="txn_stage",
    target="txn_target",
    rules=(
        Lookup("company_id", "issuer", "company_target", "isin", "company_id"),
        Lookup("shareholder_id", "holder_name", "holder_target", "shareholder_name", "holder_key"),
        Direct("source_transaction_id", "txn_id"),
        Direct("transaction_type", None),
        Direct("units", "units"),
        Direct("trade_date", "date"),
        Expression("transaction_description", "{description} ({trade_ref})"),
    ),
)


def spec_problems(spark: SparkSession, mapping: Mapping, stage: DataFrame, contract: TargetContract,
                  tables: dict[str, DataFrame]) -> DataFrame:
    """Every problem of a spec against the schemas, one row per target column and problem."""
    problems = check_mapping(mapping, stage.columns, contract, {n: t.columns for n, t in tables.items()})
    rows = sorted({(p.target_column, p.problem) for p in problems})
    schema = T.StructType([T.StructField("target_column", T.StringType()), T.StructField("problem", T.StringType())])
    return spark.createDataFrame(rows, schema)


def check_mapping_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    spec = FAULTY_TRANSACTION_SPEC
    return spec_problems(spark, spec, tables("txn_stage"), reg.TXN_TARGET, lookup_tables(tables, spec))


def constraint_violations(mapped_rows: DataFrame, contract: TargetContract) -> DataFrame:
    """Rows whose rules succeeded but whose text exceeds its column's maximum length."""
    ok = mapped_rows.where(F.col("error_kind").isNull())
    limited = [c for c in contract.mapped_columns if c.max_length is not None and isinstance(c.dtype, T.StringType)]
    stacked = ok.select(
        "_src_file",
        "_src_row",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c.name).alias("column_name"),
                        F.length(F.col(c.name)).alias("length"),
                        F.lit(c.max_length).alias("max_length"),
                        F.col(c.name).cast("string").alias("value"),
                    )
                    for c in limited
                ]
            )
        ),
    )
    return stacked.where(F.col("length") > F.col("max_length")).drop("max_length")


def target_constraint_check_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = mapped(spark, tables_dir, reg.TRANSACTIONS_TO_PROD, check_constraints=False)
    return constraint_violations(rows, reg.TXN_TARGET)


def reject_summary(mapped_rows: DataFrame) -> DataFrame:
    """Rejects by column and reason, with the first source position of each."""
    rejects = reject_rows(mapped_rows)
    return rejects.groupBy("error_column", "error_kind").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        (F.countDistinct("error_value") + F.max(F.col("error_value").isNull().cast("int"))).alias("distinct_values"),
        F.min(F.struct("_src_file", "_src_row")).alias("first"),
    ).select(
        "error_column", "error_kind", "rejected_rows", "distinct_values",
        F.col("first._src_file").alias("first_file"), F.col("first._src_row").alias("first_row"),
    )


def reject_summary_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reject_summary(map_transactions(spark, tables_dir))


def holdings_register_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean mapped holdings with company names, largest positions first."""
    companies = Tables(spark, tables_dir)("company_target").select("company_id", "company_name")
    rows = clean_rows(map_holdings(spark, tables_dir))
    return (
        rows.join(companies, "company_id", "left")
        .select("_src_file", "_src_row", "company_name", "identifier", "units", "as_of_date")
        .orderBy(F.col("units").desc_nulls_last(), "_src_file", "_src_row")
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what some of the queries above return; tests compare the Spark jobs with it.

SPLIT_CORPORATE_ACTIONS_SQL = f"""
SELECT target, _src_file, _src_row, action_id FROM (
  SELECT CASE upper(regexp_replace(type, '^{SQL_SPACE_CLASS}+|{SQL_SPACE_CLASS}+$', '', 'g'))
         WHEN 'DIVIDEND' THEN 'dividend_events' WHEN 'SPLIT' THEN 'split_events' END AS target,
         _src_file, _src_row, action_id
  FROM action_stage) WHERE target IS NOT NULL
"""

ACTION_CODES_TEMPLATE_SQL = f"""
SELECT _src_file, _src_row, {sql_clean("'CA_' || coalesce(action_id, '')")} AS action_code,
       length({sql_clean("'CA_' || coalesce(action_id, '')")}) > 20 AS too_long
FROM action_stage
"""

AMBIGUOUS_LOOKUP_NAMES_SQL = f"""
SELECT lower({sql_clean('shareholder_name')}) AS name_key, count(*) AS row_count,
       max(shareholder_id) AS chosen_id, list(shareholder_id ORDER BY shareholder_id) AS all_ids
FROM holder_target WHERE {sql_clean('shareholder_name')} IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

LOOKUP_SHAREHOLDER_IDS_SQL = f"""
WITH side AS (
  SELECT lower({sql_clean('shareholder_name')}) AS k, max(shareholder_id) AS id
  FROM holder_target WHERE {sql_clean('shareholder_name')} IS NOT NULL GROUP BY 1)
SELECT s._src_file, s._src_row, s.holder, side.id AS shareholder_id, side.k IS NOT NULL AS hit,
       CASE WHEN {sql_clean('s.holder')} IS NOT NULL AND side.k IS NULL THEN 'lookup_miss' END AS error
FROM txn_stage s LEFT JOIN side ON lower({sql_clean('s.holder')}) = side.k
"""

TYPE_BOOLEANS_SQL = f"""
SELECT _src_file, _src_row, drp_flag AS raw,
       CASE WHEN lower({sql_clean('drp_flag')}) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower({sql_clean('drp_flag')}) IN ('false', 'f', 'no', 'n', '0') THEN false END AS value,
       CASE WHEN {sql_clean('drp_flag')} IS NOT NULL
             AND lower({sql_clean('drp_flag')}) NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
            THEN 'cast' END AS error
FROM holder_stage
"""

TRANSLATE_HOLDER_CODES_SQL = " UNION ALL ".join(
    f"""SELECT _src_file, _src_row, '{column}' AS column_name, {column} AS raw,
       CASE upper({sql_clean(column)}) {' '.join(f"WHEN '{k}' THEN '{v}'" for k, v in pairs)} END AS code,
       CASE WHEN {sql_clean(column)} IS NOT NULL AND upper({sql_clean(column)}) NOT IN
            ({', '.join(f"'{k}'" for k, _ in pairs)}) THEN 'unmapped' END AS error
FROM holder_stage"""
    for column, pairs in reg.HOLDER_CODE_MAPS
)
