"""The per-contract feature table and the full churn run.

Order is part of the result: segment means are computed
before the invoice join removes rows; outcome rarity sees only contracts that
have invoices; member rarity sees the whole member table; rare feature values
are folded after the holder fan-out and the outlier filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.functions.text import clean_text
from churnlens.operators.categories import fold_rare
from churnlens.operators.joins import stored
from churnlens.operators.metrics import class_distribution, classification_metrics
from churnlens.operators.sampling import split_by_key, undersample
from churnlens.plans import members as M
from churnlens.plans.collections import with_outcome_counts
from churnlens.plans.contracts import shared_earliest, status_columns
from churnlens.plans.invoices import discount_summary_rows
from churnlens.plans.modelling import (
    fit_churn_model, risk_report_rows, score, write_risk_report,
)
from churnlens.session import fresh_dir
from churnlens.sources.reports import write_dated_csv
from churnlens.sources.tables import read_inscritos, read_programas

CATEGORICAL = config.CATEGORICAL_FEATURES
NUMERIC = config.NUMERIC_FEATURES
EXTRA = ["EstadoActual", "tomador", "idTomador", "valorUltimaCuota", "qFacturas", "qDescOtorgado",
         "cambioCuota", "profesionTomador", "gestionNoExitoso", "gestionCambioCuotas"]
FEATURE_COLUMNS = ["codigoPrograma", "estado", "etiqueta", *CATEGORICAL, *NUMERIC, *EXTRA]


def churn_features(programas: DataFrame, members: DataFrame) -> DataFrame:
    """Raw contract export and member rows to the labelled per-contract feature table."""
    earliest = shared_earliest(programas)
    rows = discount_summary_rows(programas, earliest=earliest)
    rows = rows.withColumn("cambioCuota", F.col("valorUltimaCuota") - F.col("valorCuota1"))
    rows = with_outcome_counts(rows, programas, earliest)
    rows = M.with_known_holder_features(rows, members)
    rows = rows.select("*", *M.compact_labels(), clean_text(F.col("LocalidadVenta")).alias("localidad"),
                       *status_columns())
    rows = rows.where(M.outlier_mask())
    as_text = {c: F.coalesce(F.col(c).cast("string"), F.lit("nan")) for c in CATEGORICAL}
    # Folding counts values before replacing them; the stored table keeps the
    # two passes from recomputing the whole pipeline and bounds the lineage.
    rows = stored(rows.withColumns(as_text))
    folded = fold_rare(rows, CATEGORICAL, config.CATEGORY_SHARE, config.OTHER_TITLE)
    folded = folded.withColumns({c: F.col(c).cast("double") for c in NUMERIC})
    return folded.select(*FEATURE_COLUMNS)


def build_churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-contract feature table with label, from the contract export and member workbook."""
    return churn_features(read_programas(spark, source_dir), read_inscritos(spark, source_dir))


def churn_risk_run(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   run_date: dt.date | None = None, trees: int = config.GBT_TREES) -> DataFrame:
    """Full run: features, balance, split, scale, train, evaluate, flag, report.

    Writes under ``output_dir``: the feature table, the saved model, test
    metrics and class distribution, the dated text report and a dated CSV of
    the flagged rows with all their columns. Returns the flagged rows.
    """
    out = output_dir or fresh_dir(spark, "churn_risk_run")
    run_date = run_date or dt.date.today()
    build_churn_features(spark, source_dir).write.mode("errorifexists").parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    labelled = features.where(F.col("etiqueta").isNotNull())
    balanced = undersample(labelled, "etiqueta", 0, config.UNDERSAMPLE_SEED, FEATURE_COLUMNS)
    split = split_by_key(balanced, "codigoPrograma", config.TEST_SHARE, config.SPLIT_SEED)
    split.write.mode("errorifexists").parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    model = fit_churn_model(labelled, split.where(F.col("parte") == "train"), trees)
    model.write().save(f"{out}/model")
    tested = score(model, split.where(F.col("parte") == "test"))
    metrics = classification_metrics(tested, "etiqueta", "prediccion")
    metrics.write.mode("errorifexists").parquet(f"{out}/metrics")
    class_distribution(tested, "prediccion", {0: config.LABEL_ACTIVE, 1: config.LABEL_INACTIVE}) \
        .write.mode("errorifexists").parquet(f"{out}/class_distribution")
    active = labelled.where(F.col("etiqueta") == 0)
    flagged = score(model, active).where(F.col("prediccion") == 1) \
        .drop("features", "rawPrediction", "probability", "prediction",
              *[c for c in model.transform(active.limit(0)).columns if c.endswith(("__code", "__z"))])
    flagged.write.mode("errorifexists").parquet(f"{out}/flagged")
    flagged = spark.read.parquet(f"{out}/flagged")
    write_dated_csv(flagged, out, run_date)
    codes = flagged.select("codigoPrograma").distinct()
    write_risk_report(risk_report_rows(codes, spark.read.parquet(f"{out}/metrics")), out, run_date)
    return flagged
