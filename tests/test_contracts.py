import pytest

from churnlens.plans import contracts as C
from tests.oracle import assert_matches_sql

CASES = [
    (C.earliest_request_per_status, C.EARLIEST_REQUEST_PER_STATUS_SQL),
    (C.export_as_of_time, C.EXPORT_AS_OF_TIME_SQL),
    (C.contract_field_parsing, C.CONTRACT_FIELD_PARSING_SQL),
    (C.clean_family_contracts, C.CLEAN_FAMILY_CONTRACTS_SQL),
    (C.impute_first_fee, C.IMPUTE_FIRST_FEE_SQL),
    (C.contract_duration_days, C.CONTRACT_DURATION_DAYS_SQL),
    (C.status_label, C.STATUS_LABEL_SQL),
    (C.fee_change, C.FEE_CHANGE_SQL),
    (C.cancellation_reason_counts, C.CANCELLATION_REASON_COUNTS_SQL),
    (C.duplicate_contract_report, C.DUPLICATE_CONTRACT_REPORT_SQL),
    (C.business_line_profile, C.BUSINESS_LINE_PROFILE_SQL),
    (C.export_quality_report, C.EXPORT_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_contract_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_contract_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)
