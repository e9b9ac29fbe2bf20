"""The share-registry migration: target contracts and the five mappings.

Loads run in this order so children resolve keys their parents issued:
companies, shareholders, corporate actions, transactions, holdings.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import types as T

from tidemark.plans.spec import (
    Constant,
    Direct,
    Expression,
    Lookup,
    Mapping,
    Null,
    TargetColumn,
    TargetContract,
    ValueMap,
)

BIGINT = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
DATE = T.DateType()

COMPANY_TARGET = TargetContract(
    "company_target",
    (
        TargetColumn("company_id", BIGINT, generated=True),
        TargetColumn("company_name", TEXT),
        TargetColumn("ticker", TEXT, 20),
        TargetColumn("exchange_code", TEXT, 20),
        TargetColumn("isin", TEXT, 20),
        TargetColumn("sedol", TEXT, 20),
        TargetColumn("currency_id", INT),
        TargetColumn("shares_outstanding", T.DecimalType(20, 0)),
        TargetColumn("company_status", TEXT, 1),
        TargetColumn("listing_date", DATE),
    ),
)

HOLDER_TARGET = TargetContract(
    "holder_target",
    (
        TargetColumn("shareholder_id", BIGINT, generated=True),
        TargetColumn("company_id", BIGINT),
        TargetColumn("shareholder_name", TEXT),
        TargetColumn("shareholder_type", TEXT, 1),
        TargetColumn("residency_country_id", INT),
        TargetColumn("currency_id", INT),
        TargetColumn("shareholder_status", TEXT, 1),
        TargetColumn("holder_reference_type", TEXT, 10),
        TargetColumn("holder_reference_number", TEXT, 50),
        TargetColumn("communication_preference", TEXT, 1),
        TargetColumn("holder_category", TEXT, 1),
    ),
)

ACTION_TARGET = TargetContract(
    "corporate_actions",
    (
        TargetColumn("corporate_action_id", BIGINT, generated=True),
        TargetColumn("company_id", BIGINT),
        TargetColumn("action_code", TEXT, 20),
        TargetColumn("action_type", TEXT, 20),
        TargetColumn("ex_date", DATE),
        TargetColumn("record_date", DATE),
        TargetColumn("payment_date", DATE),
        TargetColumn("effective_date", DATE),
        TargetColumn("drp_price", T.DecimalType(18, 4)),
        TargetColumn("amount_per_unit", T.DecimalType(18, 4)),
        TargetColumn("split_ratio", T.DecimalType(18, 4)),
    ),
)

TXN_TARGET = TargetContract(
    "txn_target",
    (
        TargetColumn("transaction_id", BIGINT, generated=True),
        TargetColumn("company_id", BIGINT),
        TargetColumn("shareholder_id", BIGINT),
        TargetColumn("source_transaction_id", TEXT, 20),
        TargetColumn("transaction_type", TEXT, 10),
        TargetColumn("units", T.DecimalType(20, 4)),
        TargetColumn("transaction_date", DATE),
        TargetColumn("transaction_description", TEXT, 100),
    ),
)

HOLDINGS_TARGET = TargetContract(
    "holdings",
    (
        TargetColumn("holding_id", BIGINT, generated=True),
        TargetColumn("company_id", BIGINT),
        TargetColumn("shareholder_id", BIGINT),
        TargetColumn("identifier", TEXT, 20),
        TargetColumn("units", T.DecimalType(20, 4)),
        TargetColumn("as_of_date", DATE),
    ),
)

CONTRACTS = {c.name: c for c in (COMPANY_TARGET, HOLDER_TARGET, ACTION_TARGET, TXN_TARGET, HOLDINGS_TARGET)}

# Company status codes of the extract and their one-letter target codes.
COMPANY_STATUS_MAP = (("ACTIVE", "A"), ("SUSPENDED", "S"), ("DELISTED", "D"))

# Shareholder code maps: extract code -> one-letter target code.
HOLDER_TYPE_MAP = (("FUND", "F"), ("INDIVIDUAL", "I"), ("JOINT", "J"), ("SMSF", "S"), ("TRUST", "T"))
HOLDER_STATUS_MAP = (("ACTIVE", "A"), ("CLOSED", "C"), ("DECEASED", "D"), ("DORMANT", "O"), ("SUSPENDED", "S"))
COMMUNICATION_MAP = (("EMAIL", "E"), ("POST", "P"))
HOLDER_CATEGORY_MAP = (("FOUNDATION", "F"), ("INSTITUTIONAL", "I"), ("RETAIL", "R"))

# The coded shareholder columns and their maps, in extract order.
HOLDER_CODE_MAPS = (
    ("holder_type", HOLDER_TYPE_MAP),
    ("holder_status", HOLDER_STATUS_MAP),
    ("communication_preference", COMMUNICATION_MAP),
    ("holder_category", HOLDER_CATEGORY_MAP),
)

COMPANIES_TO_PROD = Mapping(
    name="companies_to_prod",
    source="company_stage",
    target="company_target",
    rules=(
        Direct("company_name", "company_name"),
        Direct("ticker", "ticker"),
        Direct("exchange_code", "exchange"),
        Direct("isin", "isin"),
        Null("sedol"),
        Lookup("currency_id", "currency", "ref_currency", "currency_code", "currency_id"),
        Direct("shares_outstanding", "shares_outstanding"),
        ValueMap("company_status", "status", COMPANY_STATUS_MAP),
        Direct("listing_date", "listing_date"),
    ),
    key=("isin",),
)

def for_issuer(mapping: Mapping, company_id: int) -> Mapping:
    """A mapping for extracts that name no issuer: company_id is a constant."""
    constant = Constant("company_id", str(company_id))
    return replace(mapping, rules=tuple(constant if r.target == "company_id" else r for r in mapping.rules))


HOLDERS_TO_PROD = Mapping(
    name="holders_to_prod",
    source="holder_stage",
    target="holder_target",
    rules=(
        Lookup("company_id", "issuer", "company_target", "isin", "company_id"),
        Direct("shareholder_name", "holder_name"),
        ValueMap("shareholder_type", "holder_type", HOLDER_TYPE_MAP),
        Lookup("residency_country_id", "residency_country", "ref_country", "country_code", "country_id"),
        Lookup("currency_id", "currency", "ref_currency", "currency_code", "currency_id"),
        ValueMap("shareholder_status", "holder_status", HOLDER_STATUS_MAP),
        Direct("holder_reference_type", "holder_reference_type"),
        Direct("holder_reference_number", "holder_reference_number"),
        ValueMap("communication_preference", "communication_preference", COMMUNICATION_MAP),
        ValueMap("holder_category", "holder_category", HOLDER_CATEGORY_MAP),
    ),
    key=("holder_reference_number",),
)


ACTIONS_TO_PROD = Mapping(
    name="corporate_actions_to_prod",
    source="action_stage",
    target="corporate_actions",
    rules=(
        Lookup("company_id", "issuer", "company_target", "isin", "company_id"),
        Expression("action_code", "CA_{action_id}"),
        Direct("action_type", "type"),
        Direct("ex_date", "ex_date"),
        Direct("record_date", "record_date"),
        Direct("payment_date", "payment_date"),
        Direct("effective_date", "effective_date"),
        Direct("drp_price", "drp_price"),
        Direct("amount_per_unit", "amount_per_unit"),
        Direct("split_ratio", "stock_split_ratio"),
    ),
    key=("action_code",),
)

TRANSACTIONS_TO_PROD = Mapping(
    name="transactions_to_prod",
    source="txn_stage",
    target="txn_target",
    rules=(
        Lookup("company_id", "issuer", "company_target", "isin", "company_id"),
        Lookup("shareholder_id", "holder", "holder_target", "shareholder_name", "shareholder_id"),
        Direct("source_transaction_id", "txn_id"),
        Direct("transaction_type", "type"),
        Direct("units", "units"),
        Direct("transaction_date", "date"),
        Direct("transaction_description", "description"),
    ),
    key=("source_transaction_id",),
)

HOLDINGS_TO_PROD = Mapping(
    name="holdings_to_prod",
    source="holding_stage",
    target="holdings",
    rules=(
        Lookup("company_id", "identifier", "company_target", "isin", "company_id"),
        Lookup("shareholder_id", "holder", "holder_target", "shareholder_name", "shareholder_id"),
        Direct("identifier", "identifier"),
        Direct("units", "units"),
        Direct("as_of_date", "as_of_date"),
    ),
    key=("company_id", "shareholder_id"),
)

# Load order of the whole migration.
CHAIN = (COMPANIES_TO_PROD, HOLDERS_TO_PROD, ACTIONS_TO_PROD, TRANSACTIONS_TO_PROD, HOLDINGS_TO_PROD)

# One corporate-action extract feeds two targets through row filters on the
# staged type text (outer white space and case ignored).
_ACTION_TYPE_SQL = "upper(regexp_replace(type, '(?U)^\\\\s+|\\\\s+$', ''))"
DIVIDEND_EVENTS = Mapping(
    name="dividend_events",
    source="action_stage",
    target="dividend_events",
    rules=(Direct("action_id", "action_id"),),
    row_filter=f"{_ACTION_TYPE_SQL} = 'DIVIDEND'",
)
SPLIT_EVENTS = Mapping(
    name="split_events",
    source="action_stage",
    target="split_events",
    rules=(Direct("action_id", "action_id"),),
    row_filter=f"{_ACTION_TYPE_SQL} = 'SPLIT'",
)


def registry_invariants():
    """Declared invariants of the registry: (label, left, right, tolerance)."""
    from tidemark.operators.totals import Invariant, Measure

    return (
        Invariant("ledger_vs_outstanding", Measure("txn_target", "SUM", "units"),
                  Measure("company_target", "SUM", "shares_outstanding")),
        Invariant("holders_loaded", Measure("holder_target", "COUNT"), Measure("holder_stage", "COUNT")),
        Invariant("transactions_loaded", Measure("txn_target", "COUNT"), Measure("txn_stage", "COUNT")),
        Invariant("single_company", Measure("company_target", "VALUE", "shares_outstanding"),
                  Measure("txn_target", "SUM", "units")),
    )


# Compared columns of each target when validating against its extract.
TXN_COMPARED = ("company_id", "shareholder_id", "transaction_type", "units", "transaction_date",
                "transaction_description")
HOLDER_COMPARED = ("company_id", "shareholder_name", "shareholder_type", "residency_country_id", "currency_id",
                   "shareholder_status", "holder_reference_type", "communication_preference", "holder_category")
COMPANY_COMPARED = ("company_name", "ticker", "exchange_code", "sedol", "currency_id", "shares_outstanding",
                    "company_status", "listing_date")
ACTION_COMPARED = ("company_id", "action_type", "ex_date", "record_date", "payment_date", "effective_date", "drp_price",
                   "amount_per_unit", "split_ratio")
HOLDINGS_COMPARED = ("identifier", "units", "as_of_date")
COMPARED = {
    "company_target": COMPANY_COMPARED,
    "holder_target": HOLDER_COMPARED,
    "corporate_actions": ACTION_COMPARED,
    "txn_target": TXN_COMPARED,
    "holdings": HOLDINGS_COMPARED,
}
