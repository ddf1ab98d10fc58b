import pytest

from churnlens.plans import invoices as I
from tests.oracle import assert_matches_sql

CASES = [
    (I.invoice_lines, I.INVOICE_LINES_SQL),
    (I.invoice_summary, I.INVOICE_SUMMARY_SQL),
    (I.monthly_discount_profile, I.MONTHLY_DISCOUNT_PROFILE_SQL),
    (I.contracts_without_invoices, I.CONTRACTS_WITHOUT_INVOICES_SQL),
    (I.family_contract_discount_summary, I.FAMILY_CONTRACT_DISCOUNT_SUMMARY_SQL),
    (I.invalid_json_quarantine, I.INVALID_JSON_QUARANTINE_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_invoice_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_invoice_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)
