import math

import pytest
from pyspark.sql import functions as F

from churnlens.plans import extract as X
from churnlens.sources.tables import read_datos_modelo
from tests.oracle import assert_matches_sql

CASES = [
    (X.collapse_rare_categories, X.COLLAPSE_RARE_CATEGORIES_SQL),
    (X.category_frequency_table, X.CATEGORY_FREQUENCY_TABLE_SQL),
    (X.encode_churn_label, X.ENCODE_CHURN_LABEL_SQL),
    (X.ordinal_encode_features, X.ORDINAL_ENCODE_FEATURES_SQL),
    (X.standardize_features, X.STANDARDIZE_FEATURES_SQL),
    (X.segment_churn_rates, X.SEGMENT_CHURN_RATES_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_extract_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_extract_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_approximate_frequencies_cover_frequent_values(spark, sf001):
    from tests.oracle import duck_rows
    got = {(r.columna, r.valor): r.filas for r in X.approx_category_frequencies(spark, sf001).collect()}
    _, exact = duck_rows(X.CATEGORY_FREQUENCY_TABLE_SQL, sf001)
    total = read_datos_modelo(spark, sf001).count()
    for columna, valor, filas, share in exact:
        if share >= 0.01:
            assert (columna, valor) in got
        if (columna, valor) in got:
            assert abs(got[(columna, valor)] - filas) <= 0.01 * total


def test_balanced_undersample_is_exact_and_repeatable(spark, sf001):
    a = X.balanced_undersample(spark, sf001)
    rows = a.collect()
    ones = sum(r.etiqueta == 1 for r in rows)
    zeros = sum(r.etiqueta == 0 for r in rows)
    extract = X.labelled(read_datos_modelo(spark, sf001))
    n1 = extract.where(F.col("etiqueta") == 1).count()
    n0 = extract.where(F.col("etiqueta") == 0).count()
    assert ones == n1 and zeros == min(n1, n0)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, X.balanced_undersample(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == sorted(map(tuple, rows))


def test_train_test_split_is_disjoint_and_complete(spark, sf001):
    split = X.train_test_split(spark, sf001).collect()
    balanced = X.balanced_undersample(spark, sf001).count()
    assert len(split) == balanced
    test_codes = {r.codigoPrograma for r in split if r.parte == "test"}
    train_codes = {r.codigoPrograma for r in split if r.parte == "train"}
    assert not test_codes & train_codes
    assert len(test_codes) == math.ceil(0.3 * len(test_codes | train_codes))
