"""Plan shape of the jobs: no Python evaluation and no window without a partition key."""

import re

import pytest

from churnlens.plans import collections, contracts, extract, features, identity, invoices, localities
from churnlens.plans import members, notes

JOBS = [
    contracts.earliest_request_per_status, contracts.contract_field_parsing,
    contracts.clean_family_contracts, contracts.impute_first_fee, contracts.contract_duration_days,
    contracts.status_label, contracts.fee_change, contracts.cancellation_reason_counts,
    contracts.duplicate_contract_report, contracts.business_line_profile,
    invoices.invoice_lines, invoices.invoice_summary, invoices.monthly_discount_profile,
    invoices.contracts_without_invoices, invoices.family_contract_discount_summary,
    collections.collection_attempts, collections.collection_lag_days,
    collections.rare_collection_outcomes, collections.collection_outcome_pivot,
    collections.outcome_measures_pivot,
    members.clean_member_text, members.rare_member_categories, members.profession_count_pivot,
    members.kinship_count_pivot, members.member_mean_age, members.holder_plan_profession,
    members.household_outlier_filter, members.holder_name_fanout_report,
    extract.collapse_rare_categories, extract.category_frequency_table,
    extract.approx_category_frequencies, extract.balanced_undersample, extract.train_test_split,
    extract.standardize_features, extract.segment_churn_rates,
    identity.holder_identity_groups, notes.recent_observation_notes, localities.churn_by_locality,
    features.build_churn_features,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_and_partitions_windows(spark, tiny, job):
    plan = physical_plan(job(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_scans_read_only_needed_columns(spark, tiny):
    df = contracts.business_line_profile(spark, tiny)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = df._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    for wide in ("Cuotas", "GestionesRecaudo", "Observaciones", "Direccion"):
        assert wide not in schema
