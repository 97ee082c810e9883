"""CSV readers keep text exactly and fail on missing required columns."""

import datetime as dt
from decimal import Decimal

import pytest

from revlens.session import run_dir
from revlens.sources.csv import read_query_history, read_seed_csv


def write(spark, name, text):
    path = f"{run_dir(spark, 'csv_test')}/{name}"
    from pathlib import Path
    Path(path).mkdir(parents=True)
    (Path(path) / "part.csv").write_text(text, encoding="utf-8")
    return path


def test_seed_csv_keeps_text_and_nulls(spark):
    # Made-up account rows for the test.
    text = ('account_id,account_name,account_type,industry,employee_count,billing_country,billing_state,'
            'annual_revenue_usd,owner_id,created_at,updated_at,is_deleted\n'
            '001A,"  Acme, ""Global"" ",Customer,,12,Deutschland,"Baden-\nWürttemberg",1234.50,,2024-01-02,,TRUE\n'
            '001B,Ωmega,,Tech,,,,,,2024-01-03,2024-02-01,\n')
    rows = read_seed_csv(spark, write(spark, "accounts", text)).collect()
    assert rows[0].account_name == '  Acme, "Global" ' and rows[0].industry is None
    assert rows[0].billing_state == "Baden-\nWürttemberg" and rows[0].annual_revenue_usd == Decimal("1234.50")
    assert rows[0].is_deleted is True and rows[0].created_at == dt.date(2024, 1, 2) and rows[0].updated_at is None
    assert rows[1].account_name == "Ωmega" and rows[1].is_deleted is None


def test_query_log_defaults_and_required_columns(spark):
    # Made-up log rows for the test.
    ok = write(spark, "log", 'query_id,query_text,extra\n"q1","SELECT\n ""X"" ",1\n"q2","",2\n')
    rows = read_query_history(spark, ok).collect()
    assert [tuple(r) for r in rows] == [("q1", "", 'SELECT\n "X" ', "UNKNOWN"), ("q2", "", "", "UNKNOWN")]
    bad = write(spark, "badlog", "query_id,prompt\nq1,p\n")
    with pytest.raises(ValueError):
        read_query_history(spark, bad)
