import pytest

from churnlens.plans import members as M
from tests.oracle import assert_matches_sql

CASES = [
    (M.clean_member_text, M.CLEAN_MEMBER_TEXT_SQL),
    (M.normalized_member_professions, M.NORMALIZED_MEMBER_PROFESSIONS_SQL),
    (M.rare_member_categories, M.RARE_MEMBER_CATEGORIES_SQL),
    (M.profession_count_pivot, M.PROFESSION_COUNT_PIVOT_SQL),
    (M.kinship_count_pivot, M.KINSHIP_COUNT_PIVOT_SQL),
    (M.member_mean_age, M.MEMBER_MEAN_AGE_SQL),
    (M.holder_plan_profession, M.HOLDER_PLAN_PROFESSION_SQL),
    (M.compact_plan_profession_labels, M.COMPACT_PLAN_PROFESSION_LABELS_SQL),
    (M.household_outlier_filter, M.HOUSEHOLD_OUTLIER_FILTER_SQL),
    (M.holder_name_fanout_report, M.HOLDER_NAME_FANOUT_REPORT_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_member_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_member_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_churn_by_locality_matches_sql(spark, folder, request):
    from churnlens.plans import localities
    d = request.getfixturevalue(folder)
    assert_matches_sql(localities.churn_by_locality(spark, d), localities.CHURN_BY_LOCALITY_SQL, d)
