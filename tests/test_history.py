"""Churn over time, against reference SQL and laws that hold on any contracts."""

import datetime as dt
import os
import random

import pytest

from churnlens import schemas
from churnlens.plans import history as H
from churnlens.sources.tables import read_programas
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(H.monthly_churn_rate, H.MONTHLY_CHURN_RATE_SQL), (H.churn_features_at_date, H.CHURN_FEATURES_AT_DATE_SQL)],
                         ids=["monthly", "features"])
def test_history_jobs_match_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, d), sql, d)


def contracts(spark, rows):
    """Export rows with a code, status, start, end and invoices; everything else is null."""
    fields = {f.name: None for f in schemas.PROGRAMAS}
    full = [tuple((fields | {"codigoPrograma": c, "EstadoActual": s, "fechaSolicitud": a, "FechaRescindido": b and str(b), "Cuotas": q,
                             "TipoPrograma": "Familiar"}).values()) for c, s, a, b, q in rows]
    return spark.createDataFrame(full, schemas.PROGRAMAS)


def test_monthly_rates_add_up_on_random_intervals(spark):
    rng, start, rows = random.Random(3), dt.datetime(2020, 1, 15), []
    for code in range(300):
        a = start + dt.timedelta(days=rng.randint(0, 900), minutes=rng.randint(0, 1439))
        b = a + dt.timedelta(days=rng.randint(-20, 400)) if rng.random() < 0.5 else None
        rows.append((code, "Inactivo - x" if b or rng.random() < 0.1 else "Activo", a, b, None))
    rows.append((999, "Activo", start + dt.timedelta(days=1200), None, None))
    months = H.monthly_rates(contracts(spark, rows)).orderBy("mes").collect()
    spans = [(a, b) for _, s, a, b, _ in rows if (b is None and s == "Activo") or (b and b >= a)]
    assert months[0].mes == dt.date(2020, 1, 1) and len(months) == 40
    for now, later in zip(months, months[1:]):
        assert now.activos + now.altas - now.bajas == later.activos
        assert now.activos == sum(a.date() < now.mes and (b is None or b.date() >= now.mes) for a, b in spans)
        assert now.tasa is None or 0 <= now.tasa <= 1
    assert sum(m.altas for m in months) == len(spans)
    assert H.monthly_rates(contracts(spark, rows).limit(0)).isEmpty()


def test_invoices_from_the_date_on_change_nothing(spark):
    invoice = '{"factura":"%s","valorCuotaSinDescuento":"%s","porcentajeDescuento":"%s","valorDescuento":"5","periodoCuota":"%s - 31\\/12\\/2022"}'
    early = [invoice % (1, 100, 10, "01\\/01\\/2022"), invoice % (2, 130, 20, "01\\/02\\/2022"), invoice % (3, 150, 30, "1\\/2\\/2022")]
    late = [invoice % (4, 999, 90, "01\\/06\\/2022")]
    rows = lambda items: contracts(spark, [(1, "Inactivo", dt.datetime(2021, 12, 31, 12), dt.datetime(2022, 11, 27), "[" + ",".join(items) + "]"),
                                           (2, "Activo", dt.datetime(2022, 5, 31), None, None), (3, "Activo", dt.datetime(2022, 6, 1), None, None)])
    want = {(1, 151, 3, 20.0, 3, 40.0, 1), (2, 1, 0, None, 0, None, 0)}
    for items in (early, early + late):
        assert {tuple(r) for r in H.features_at(rows(items), dt.date(2022, 6, 1)).collect()} == want


def test_backtest_scores_every_contract_running_at_the_test_date(spark, sf001, tmp_path):
    scored = H.backtest_churn_run(spark, sf001, output_dir=f"{tmp_path}/run")
    running = H.churn_features_at_date(spark, sf001)
    key = ["codigoPrograma", "cancelado"]
    assert sorted(scored.select(key).collect()) == sorted(running.select(key).collect())
    assert scored.where("probabilidad BETWEEN 0 AND 1 AND prediccion IN (0, 1)").count() == scored.count()
    assert spark.read.parquet(f"{tmp_path}/run/metrics").columns == ["recall", "f1", "auc"]
    again = H.backtest_churn_run(spark, sf001)
    assert sorted(scored.collect()) == sorted(again.collect())


def test_chances_rank_contracts_better_than_chance(spark):
    rows = H.backtest_churn_run(spark, os.path.join(data_root(), "sf0.1")).collect()
    gone, stay = ([r.probabilidad for r in rows if r.cancelado == c] for c in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in gone for b in stay) > 0.55 * len(gone) * len(stay)
