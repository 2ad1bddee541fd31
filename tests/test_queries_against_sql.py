"""Test every query that has a reference SQL statement on sample, edge-case and empty tables."""

import pytest

from tallyworks.catalog import QUERIES
from tallyworks.plans.claims import sql as claims
from tallyworks.plans.models import sql as models
from tallyworks.plans.profit import sql as profit
from tallyworks.plans.sales import sql as sales
from tallyworks.plans.snapshots import sql as snapshots
from tallyworks.plans.workforce import sql as workforce
from tallyworks.streaming import sql as streaming
from tests.compare import assert_matches_sql

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (profit, sales, claims, snapshots, workforce, models)
    for name in QUERIES
    if hasattr(module, name.upper())
} | {
    "stream_daily_sales": sales.ALL_DAILY_TOTALS,
    "stream_sales_profit": streaming.ALL_DAILY_PROFIT,
    "stream_sheet_duplicate_keys": streaming.REPEATED_SHEET_KEYS,
    "stream_claims_upsert": claims.CURRENT_CLAIMS,
    "stream_claim_order_match": streaming.CLAIM_ORDER_MATCHES,
}

ORDERED_QUERIES = {
    "employees_sorted",
    "leavers_by_age_band",
    "top_earners",
    "attrition_by_tenure",
    "attrition_by_job_ratings",
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(
        QUERIES[name](spark, tables),
        SQL_STATEMENTS[name],
        tables,
        name in ORDERED_QUERIES,
    )
