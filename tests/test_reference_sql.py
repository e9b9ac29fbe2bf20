"""Jobs against the reference SQL kept beside them, evaluated by DuckDB on the same tables."""

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import pytest

from tidemark.jobs import mapping, profiles, reconcile, typing

CASES = {
    "unresolved_key_audit": (profiles.unresolved_key_audit, profiles.UNRESOLVED_KEY_AUDIT_SQL),
    "totals_by_transaction_type": (profiles.totals_by_transaction_type, profiles.TOTALS_BY_TRANSACTION_TYPE_SQL),
    "chain_census": (profiles.chain_census, profiles.CHAIN_CENSUS_SQL),
    "staging_vs_target_counts": (profiles.staging_vs_target_counts, profiles.STAGING_VS_TARGET_COUNTS_SQL),
    "candidate_key_counts": (profiles.candidate_key_counts, profiles.CANDIDATE_KEY_COUNTS_SQL),
    "staged_key_duplicates": (profiles.staged_key_duplicates, profiles.STAGED_KEY_DUPLICATES_SQL),
    "code_domain": (profiles.code_domain, profiles.CODE_DOMAIN_SQL),
    "code_frequency": (profiles.code_frequency, profiles.CODE_FREQUENCY_SQL),
    "discard_audit": (profiles.discard_audit, profiles.DISCARD_AUDIT_SQL),
    "latest_run_per_mapping": (profiles.latest_run_per_mapping, profiles.LATEST_RUN_PER_MAPPING_SQL),
    "run_outcomes_by_mapping": (profiles.run_outcomes_by_mapping, profiles.RUN_OUTCOMES_BY_MAPPING_SQL),
    "key_resolution_transactions": (profiles.key_resolution_transactions, profiles.KEY_RESOLUTION_TRANSACTIONS_SQL),
    "key_resolution_holders": (profiles.key_resolution_holders, profiles.KEY_RESOLUTION_HOLDERS_SQL),
    "ledger_vs_outstanding_by_company": (profiles.ledger_vs_outstanding_by_company,
                                         profiles.LEDGER_VS_OUTSTANDING_BY_COMPANY_SQL),
    "reconstruct_holdings_as_of": (profiles.reconstruct_holdings_as_of, profiles.RECONSTRUCT_HOLDINGS_AS_OF_SQL),
    "overdrawn_positions": (profiles.overdrawn_positions, profiles.OVERDRAWN_POSITIONS_SQL),
    "split_corporate_actions": (mapping.split_corporate_actions, mapping.SPLIT_CORPORATE_ACTIONS_SQL),
    "action_codes_template": (mapping.action_codes_template, mapping.ACTION_CODES_TEMPLATE_SQL),
    "ambiguous_lookup_names": (mapping.ambiguous_lookup_names, mapping.AMBIGUOUS_LOOKUP_NAMES_SQL),
    "lookup_shareholder_ids": (mapping.lookup_shareholder_ids, mapping.LOOKUP_SHAREHOLDER_IDS_SQL),
    "type_booleans": (typing.type_booleans, mapping.TYPE_BOOLEANS_SQL),
    "render_keys": (reconcile.render_keys, reconcile.RENDER_KEYS_SQL),
    "translate_holder_codes": (mapping.translate_holder_codes, mapping.TRANSLATE_HOLDER_CODES_SQL),
    "value_map_drift": (profiles.value_map_drift, profiles.VALUE_MAP_DRIFT_SQL),
    "declared_invariants": (reconcile.declared_invariants, profiles.DECLARED_INVARIANTS_SQL),
    "clean_text": (typing.clean_text_job, typing.CLEAN_TEXT_SQL),
}


def normalise(v):
    if isinstance(v, Decimal):
        return ("num", v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return v


def as_rows(rows):
    return sorted((tuple(normalise(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = as_rows(job(spark, folder).collect())
    want = as_rows(con.execute(sql).fetchall())
    assert got == want
