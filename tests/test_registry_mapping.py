"""The registry's transaction and holdings mappings against a plain-Python statement of the rules."""

import os

import pandas as pd
import pytest

from test_casts import py_clean, py_date, py_decimal

from tidemark.jobs import mapping


def lookup_table(df, match, returns):
    table = {}
    for m, r in zip(df[match], df[returns]):
        k = py_clean(m)
        if k is None:
            continue
        k = k.lower()
        r = None if pd.isna(r) else int(r)
        if k not in table or (r is not None and (table[k] is None or r > table[k])):
            table[k] = r
    return table


def py_map(stage, rules, limits):
    """rules: (target, kind, source, table) in order; kind is lookup, decimal, date or text."""
    out = {}
    for row in stage.to_dict("records"):
        values, error = {}, None
        for target, kind, source, table in rules:
            raw = row[source]
            raw = None if raw is None or (isinstance(raw, float) and pd.isna(raw)) else raw
            if kind == "lookup":
                key = py_clean(raw)
                if key is None:
                    values[target] = None
                elif key.lower() in table:
                    values[target] = table[key.lower()]
                else:
                    error = error or (target, "lookup_miss", raw)
            elif kind == "decimal":
                v, bad = py_decimal(raw)
                values[target] = v
                if bad:
                    error = error or (target, "cast", raw)
            elif kind == "date":
                v, bad = py_date(raw)
                values[target] = v
                if bad:
                    error = error or (target, "cast", raw)
            else:
                values[target] = py_clean(raw)
        if error is None:
            for target, kind, source, _ in rules:
                if target in limits and values[target] is not None and len(values[target]) > limits[target]:
                    error = (target, "constraint", row[source])
                    break
        if error is not None:
            values = {k: None for k in values}
        out[(row["_src_file"], row["_src_row"])] = (values, error)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_map_transactions_matches_rules(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    def read(name):
        return pd.read_parquet(os.path.join(tables, f"{name}.parquet"))

    stage, companies, holders = read("txn_stage"), read("company_target"), read("holder_target")
    rules = [
        ("company_id", "lookup", "issuer", lookup_table(companies, "isin", "company_id")),
        ("shareholder_id", "lookup", "holder", lookup_table(holders, "shareholder_name", "shareholder_id")),
        ("source_transaction_id", "text", "txn_id", None),
        ("transaction_type", "text", "type", None),
        ("units", "decimal", "units", None),
        ("transaction_date", "date", "date", None),
        ("transaction_description", "text", "description", None),
    ]
    expected = py_map(stage, rules, {"source_transaction_id": 20, "transaction_type": 10,
                                     "transaction_description": 100})
    got = mapping.map_transactions(spark, tables).collect()
    assert len(got) == len(stage)
    for r in got:
        values, error = expected[(r["_src_file"], r["_src_row"])]
        assert (r["error_column"], r["error_kind"], r["error_value"]) == (error or (None, None, None))
        assert {k: r[k] for k in values} == values
