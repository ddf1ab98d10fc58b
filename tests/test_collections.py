import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.plans import collections as G
from tests.oracle import assert_matches_sql
from tests.test_history import contracts

CASES = [
    (G.collection_attempts, G.COLLECTION_ATTEMPTS_SQL),
    (G.collection_lag_days, G.COLLECTION_LAG_DAYS_SQL),
    (G.rare_collection_outcomes, G.RARE_COLLECTION_OUTCOMES_SQL),
    (G.collection_outcome_pivot, G.COLLECTION_OUTCOME_PIVOT_SQL),
    (G.outcome_measures_pivot, G.OUTCOME_MEASURES_PIVOT_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_collection_jobs_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_collection_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_outcome_counts_read_the_attempts_once(spark):
    invoices = '[{"factura": "F1"}]'
    attempts = '[{"Estado": "Hecho - Gestión de recaudo exitosa", "FechaEnvio": "2022-02-01", "fechaidealpago": "2022-02-01"}]'
    programas = contracts(spark, [(k, "Activo", dt.datetime(2022, 1, 1), None, invoices) for k in (1, 2)]).withColumn("GestionesRecaudo", F.lit(attempts))
    counts = G.frequent_outcome_counts(programas)
    assert sorted((r.codigoPrograma, r.gestionExitosa, r.gestionNoExitoso) for r in counts.collect()) == [(1, 1, 0), (2, 1, 0)]
    assert counts.inputFiles()  # the stored attempts, not the export, which has no files here
