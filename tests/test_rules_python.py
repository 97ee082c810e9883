"""Jobs without reference SQL, checked against plain-Python versions of their rules on the tables."""

import datetime as dt
import json
import re

import duckdb

from revlens.operators import ingest as G
from revlens.operators import semantic as SM
from revlens.plans import support, usage
from revlens.sources.tables import read_table

COUNTERS = G.COUNTERS


def py_good(payload):
    if payload is None:
        return False
    try:
        d = json.loads(payload)
    except ValueError:
        return False
    if not isinstance(d, dict):
        return False
    ws = d.get("workspace_id")
    if not isinstance(ws, str) or ws == "":
        return False
    date = d.get("date")
    if not isinstance(date, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", date):
        return False
    try:
        dt.date.fromisoformat(date)
        upd = d.get("updated_at")
        if not isinstance(upd, str) or not re.match(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}", upd):
            return False
        dt.datetime.fromisoformat(upd.replace("Z", "+00:00"))
    except ValueError:
        return False
    return all(d.get(c) is None or (isinstance(d[c], int) and not isinstance(d[c], bool)) for c in COUNTERS)


def test_quarantine_matches_python_rules(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = duckdb.sql(f"SELECT DISTINCT record_id, payload FROM '{folder}/usage_landing.parquet'").fetchall()
        want = {rid for rid, p in rows if py_good(p)}
        good, bad = G.quarantine_bad_records(read_table(spark, folder, "usage_landing"))
        got = {r.record_id for r in good.collect()}
        assert got == want
        assert good.count() + bad.count() == len({rid for rid, _ in rows})


def test_tokens_match_python(spark, sf001):
    rows = duckdb.sql(f"SELECT DISTINCT question_id, question FROM '{sf001}/questions.parquet'").fetchall()
    got = {r.question_id: r.tokens for r in SM.tokenize_questions(read_table(spark, sf001, "questions")).collect()}
    for qid, text in rows:
        assert got[qid] == [t for t in re.findall(r"[^\W]+", (text or "").lower()) if len(t) >= 2]


def test_approximate_queries_stay_within_bounds(spark, sf001, odd):
    for folder in (sf001, odd):
        exact = {r.day: r for r in usage.active_users(spark, folder).collect()}
        approx = {r.day: r for r in usage.approx_active_users(spark, folder).collect()}
        assert set(exact) == set(approx)
        for day, e in exact.items():
            for c in ("dau", "wau", "mau"):
                assert abs(approx[day][c] - e[c]) <= 0.05 * e[c], (day, c)
        tickets = support.current_tickets(spark, folder)
        values = {}
        for r in tickets.where("first_response_minutes IS NOT NULL").collect():
            values.setdefault(r.priority, []).append(r.first_response_minutes)
        for r in support.approx_first_response_percentiles(spark, folder).collect():
            v = sorted(values[r.priority])
            n = len(v)
            assert r.responses == n
            for p, got in ((0.5, r.p50_minutes), (0.95, r.p95_minutes)):
                ranks = [i + 1 for i, x in enumerate(v) if x == got]
                assert ranks and min(abs(k - p * n) for k in ranks) <= max(1, 0.01 * n) + 1
