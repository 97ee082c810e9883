"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tests.compare import compare
from revlens.plans import ingest, jobs, quality, query_log, reference_sql, reference_sql_names, revenue, support, usage

SPECIAL = {
    "fct_arr_without_load_time": (revenue.fct_arr, ("loaded_at",)),
    "fct_opportunities_without_load_time": (revenue.fct_opportunities, ("loaded_at",)),
    "account_wide_table_without_refresh_time": (revenue.account_wide_table, ("last_refreshed_at",)),
}


def job_for(name):
    if name in SPECIAL:
        return SPECIAL[name]
    for module in (revenue, usage, support, quality, ingest, jobs, query_log):
        if hasattr(module, name):
            return getattr(module, name), ()
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, odd, name):
    job, drop = job_for(name)
    for folder in (sf001, odd):
        assert compare(job(spark, folder), folder, reference_sql(name), drop) == [], (name, folder)
