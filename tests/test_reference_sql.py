"""Every query with reference SQL returns what its SQL states, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from closewise.plans import jobs, queries, reference_sql
from tests.conftest import assert_same_rows, data_dir

# Queries whose reference SQL describes a published end state are tested with the scenarios elsewhere.
PUBLISHED = {"replace_table", "ledger_stream_ingest", "loan_stream_ingest", "streaming_ledger_totals",
             "closed_month_alerts", "quarantine_ledger", "validate_feeds"}
FUNCTIONS = {"union_sheets": queries.union_sheets_query, "prepare_facts": jobs.prepare_facts}
NAMES = sorted(n for n in reference_sql.BY_QUERY if n not in PUBLISHED)


def query_function(name: str):
    return FUNCTIONS.get(name) or getattr(queries, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same_rows(query_function(name)(spark, path), reference_sql.BY_QUERY[name], path)


def test_quarantine_matches_reference_sql(spark):
    path = data_dir("sf0.01")
    assert_same_rows(queries.quarantine_ledger(spark, path), reference_sql.QUARANTINE_LEDGER_SQL, path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_feeds_matches_reference_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(queries.validate_feeds(spark, path), reference_sql.VALIDATE_FEEDS_SQL, path)
