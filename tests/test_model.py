"""The churn model pipeline on a planted signal built by the test."""

import datetime as dt
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnlens import config, schemas
from churnlens.operators.metrics import classification_metrics
from churnlens.plans.extract import labelled
from churnlens.plans.modelling import fit_churn_model, score, score_prepared_features, score_with_saved_model, train_churn_classifier
from churnlens.streaming.scoring import at_risk_scoring_stream


def planted_extract(spark, n=400, seed=5):
    """Made-up extract rows: churners have short durations and many unexecuted attempts."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        churn = rnd.random() < 0.4
        row = {"codigoPrograma": 1000 + i, "estado": "Inactivo" if churn else "Activo "}
        for c in config.CATEGORICAL_FEATURES:
            row[c] = rnd.choice(["0.0", "1.0", "Otros"])
        row["localidad"] = rnd.choice(["villa serena", "monte claro", None])
        for c in config.NUMERIC_FEATURES:
            row[c] = rnd.random() * 10
        row["duracion"] = rnd.gauss(300 if churn else 1500, 200)
        row["gestionNoEjecutada"] = float(rnd.randint(2, 4) if churn else rnd.randint(0, 1))
        if i % 17 == 0:
            row["edad"] = None
        rows.append(row)
    return spark.createDataFrame(rows, schemas.DATOS_MODELO)


def test_model_beats_majority_and_survives_save_and_load(spark, tmp_path):
    extract = labelled(planted_extract(spark))
    train = extract.where(F.col("codigoPrograma") % 10 < 7)
    test = extract.where(F.col("codigoPrograma") % 10 >= 7)
    model = fit_churn_model(extract, train, trees=20)
    scored = score(model, test)
    recall = classification_metrics(scored, "etiqueta", "prediccion").first().recall
    majority = max(test.where("etiqueta = 0").count(), test.where("etiqueta = 1").count()) / test.count()
    assert recall > majority + 0.1

    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    again = score(PipelineModel.load(path), test)
    before = sorted((r.codigoPrograma, r.prediccion, round(r.probabilidad, 9)) for r in scored.collect())
    after = sorted((r.codigoPrograma, r.prediccion, round(r.probabilidad, 9)) for r in again.collect())
    assert before == after


def test_unseen_values_get_a_valid_code(spark):
    extract = labelled(planted_extract(spark, n=120))
    model = fit_churn_model(extract, extract, trees=3)
    unseen = extract.limit(5).withColumn("localidad", F.lit("ciudad nueva"))
    got = score(model, unseen).select("prediccion", "probabilidad").collect()
    assert len(got) == 5
    assert all(r.prediccion in (0, 1) and 0.0 <= r.probabilidad <= 1.0 for r in got)


def test_jobs_score_alike_in_batch_and_stream(spark, tmp_path):
    source, model = str(tmp_path / "in"), str(tmp_path / "model")
    planted_extract(spark).coalesce(2).write.parquet(f"{source}/datos_modelo.parquet")
    tested = train_churn_classifier(spark, source, model, trees=3)
    assert tested.count() == tested.select("codigoPrograma").distinct().count() > 0
    batch = {r.codigoPrograma for r in score_with_saved_model(spark, source, model).where("prediccion = 1").collect()}
    stream = at_risk_scoring_stream(spark, f"{source}/datos_modelo.parquet", model_path=model, file_glob="*.parquet")
    assert {r.codigoPrograma for r in stream.collect()} == batch
    out = str(tmp_path / "out")
    flagged = {str(r.codigoPrograma) for r in score_prepared_features(spark, source, out, dt.date(2023, 8, 27), trees=3).collect()}
    head, *codes = [r.value for r in spark.read.text(f"{out}/desertores2023-08-27.txt").collect()]
    assert head.startswith("recall ") and set(codes) == flagged and len(codes) == len(flagged)
    assert spark.read.parquet(f"{out}/metrics").count() == 1
