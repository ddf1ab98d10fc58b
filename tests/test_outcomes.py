"""How contracts end and what they pay, against reference SQL and hand-worked rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnlens.plans import income as I
from churnlens.plans import outcomes as O
from tests.conftest import data_root
from tests.oracle import assert_matches_sql
from tests.test_history import contracts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (O.cancellation_incidence_by_reason, O.CANCELLATION_INCIDENCE_BY_REASON_SQL),
    (O.churn_after_note_sentiment, O.CHURN_AFTER_NOTE_SENTIMENT_SQL),
    (I.monthly_income_bridge, I.MONTHLY_INCOME_BRIDGE_SQL)], ids=["incidence", "sentiment", "income"])
def test_jobs_match_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_incidence_counts_running_contracts_while_they_are_watched(spark):
    start, days = dt.datetime(2022, 1, 1), lambda n: dt.datetime(2022, 1, 1) + dt.timedelta(days=n)
    rows = [(1, "Inactivo - b", start, days(5), None), (1, "Inactivo - a", start, days(5), None), (2, "Activo", days(55), None, None),
            (3, "Inactivo", start, days(70), None), (4, "Inactivo - a", start, days(65), None), (5, "Activo", days(100), None, None)]
    got = {(r.mesContrato, r.motivo): (r.enRiesgo, r.bajas, round(r.incidencia, 9)) for r in O.incidence_by_reason(contracts(spark, rows)).collect()}
    # Contract 5 leaves in month 0 and contract 2 in month 1, both still running.
    assert got == {(0, "a"): (5, 1, 0.2), (1, "a"): (3, 0, 0.2), (2, "a"): (2, 1, 0.6), (0, None): (5, 0, 0.0), (1, None): (3, 0, 0.0), (2, None): (2, 1, 0.4)}
    assert O.incidence_by_reason(contracts(spark, rows).limit(0)).isEmpty()


def test_later_notes_change_nothing(spark):
    corte, start = dt.date(2022, 6, 1), dt.datetime(2022, 1, 1)
    programas = contracts(spark, [(1, "Inactivo", start, dt.datetime(2022, 7, 1), None), (2, "Activo", start, None, None), (3, "Activo", start, None, None)])
    early = [(1, dt.datetime(2022, 5, 31, 23, 59), 9, 1), (1, dt.datetime(2022, 5, 1), 0, 5), (1, dt.datetime(2022, 5, 1), 0, 5), (2, dt.datetime(2022, 5, 1), None, 7)]
    late = [(1, dt.datetime(2022, 6, 1), 0, 100), (3, None, 1, 2), (3, dt.datetime(2021, 8, 4, 23, 59), 1, 2)]
    for notes in (early, early + late):
        table = spark.createDataFrame(notes, "codigoPrograma long, fechaNota timestamp_ntz, negativo int, positivo int")
        assert {tuple(r) for r in O.churn_by_sentiment(programas, table, corte).collect()} == {("1", 1, 1, 1.0), ("0", 1, 0, 0.0), (None, 1, 0, 0.0)}


def test_income_bridge_adds_up(spark):
    bills = [(1, 1, 10.0), (1, 2, 12.5), (1, 5, 9.0), (2, 1, 5.0), (2, 2, 4.0), (3, 2, 7.0)]
    billed = spark.createDataFrame([(k, dt.date(2022, m, 1), x) for k, m, x in bills], "codigoPrograma long, mes date, importe double")
    months = I.income_bridge(billed).orderBy("mes").collect()
    assert [tuple(r)[1:] for r in months] == [
        (2, 15.0, 15.0, 0.0, 0.0, 0.0, 0.0), (3, 23.5, 7.0, 0.0, 2.5, 1.0, 0.0), (0, 0.0, 0.0, 0.0, 0.0, 0.0, 23.5),
        (0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), (1, 9.0, 0.0, 9.0, 0.0, 0.0, 0.0)]
    assert I.income_bridge(billed.where(F.lit(False))).isEmpty()


def test_billed_amounts_are_spread_by_rows(spark, monkeypatch):
    line = '[{"factura": "F1", "valorCuotaConDescuento": 10, "periodoCuota": "1/2/2022 - 28/2/2022"}]'
    programas = contracts(spark, [(k, "Activo", dt.datetime(2022, 1, 1), None, None) for k in range(40)]).withColumn("Cuotas", F.lit(line))
    monkeypatch.setattr(I, "TASK_ROWS", 2)
    billed = I.billed_amounts(programas.unionByName(programas))
    assert billed.rdd.getNumPartitions() == 40
    assert sorted(tuple(r) for r in billed.collect()) == [(k, dt.date(2022, 2, 1), 10.0) for k in range(40)]
