"""The churn model: ordinal encoding, standardisation and boosted trees as one pipeline.

Features are the twenty categorical columns coded by ascending text order and
the seven numeric columns. All 27 are standardised with the mean and population
deviation of the training rows; a missing number becomes 0 after scaling, which
is the training mean. The fitted encoder, scaler and trees are saved together
as one ``PipelineModel``, so scoring applies exactly the training transform.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.operators.joins import materialize, stored
from churnlens.operators.keyed_tables import path_exists
from churnlens.operators.metrics import class_distribution, classification_metrics, flagged_codes
from churnlens.operators.ordering import with_position
from churnlens.plans.extract import (
    CATEGORICAL, NUMERIC, balanced_rows, labelled, ordinal_indexer, split_rows,
)
from churnlens.session import checkpoint_root, fresh_dir
from churnlens.sources.reports import dated_path, read_features_csv
from churnlens.sources.tables import read_datos_modelo

CODE = "__code"
FEATURES = [c + CODE for c in CATEGORICAL] + list(NUMERIC)


def gbt(trees: int = config.GBT_TREES, depth: int = config.GBT_DEPTH, step: float = config.GBT_STEP,
        seed: int = 7) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features", labelCol="_label", predictionCol="prediction", maxIter=trees,
        maxDepth=depth, stepSize=step, subsamplingRate=config.GBT_ROW_SAMPLE,
        featureSubsetStrategy=str(config.GBT_FEATURE_SAMPLE), maxBins=64, seed=seed,
        minInstancesPerNode=config.GBT_MIN_LEAF_ROWS, checkpointInterval=50)


def scaling_stage(train_coded: DataFrame) -> SQLTransformer:
    """A fitted standardiser: training means and population deviations baked into SQL."""
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"m{len(aggs)}"), F.stddev_pop(c).alias(f"s{len(aggs)}")]
    stats = train_coded.agg(*aggs).first()
    exprs = []
    for i, c in enumerate(FEATURES):
        mean, std = stats[2 * i], stats[2 * i + 1]
        mean = 0.0 if mean is None else float(mean)
        std = 1.0 if (std is None or std == 0) else float(std)
        exprs.append(f"coalesce((CAST(`{c}` AS DOUBLE) - ({mean!r})) / ({std!r}), 0.0) AS `{c}__z`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def fit_churn_model(encoder_rows: DataFrame, train: DataFrame, trees: int = config.GBT_TREES,
                    depth: int = config.GBT_DEPTH, step: float = config.GBT_STEP,
                    partitions: int = config.GBT_PARTITIONS) -> PipelineModel:
    """Fit encoder (on ``encoder_rows``), scaler and trees (on ``train``) as one pipeline.

    ``partitions`` of the training rows are read once per tree level; raise it with the data.
    """
    indexer = ordinal_indexer().fit(encoder_rows)
    coded = indexer.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    scaler = scaling_stage(coded)
    assembler = VectorAssembler(inputCols=[c + "__z" for c in FEATURES], outputCol="features",
                                handleInvalid="keep")
    prepared = assembler.transform(scaler.transform(coded)).select(
        "features", F.col("etiqueta").cast("double").alias("_label"))
    prepared = prepared.repartition(partitions)
    try:
        trees_model = gbt(trees, depth, step).fit(prepared)
    finally:
        coded.unpersist()
    return PipelineModel(stages=[indexer, scaler, assembler, trees_model])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``prediccion`` (0/1) and ``probabilidad`` of churn."""
    scored = model.transform(rows)
    return scored.withColumn("prediccion", F.col("prediction").cast("int")) \
        .withColumn("probabilidad", vector_to_array("probability")[1])


def default_model_root(spark: SparkSession, source_dir: str) -> str:
    """Folder of the models trained on ``source_dir``, one timestamped version per training."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/churnlens/models/{digest}"


def _newest_saved(spark: SparkSession, root: str) -> str | None:
    """The newest completely saved model version under ``root``, if any."""
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hroot):
        return None
    versions = sorted((s.getPath().getName() for s in fs.listStatus(hroot) if s.isDirectory()),
                      key=lambda n: int(n) if n.isdigit() else -1)
    for name in reversed(versions):
        if name.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/metadata/_SUCCESS")):
            return f"{root}/{name}"
    return None


def train_and_save(spark: SparkSession, source_dir: str, model_path: str | None = None,
                   trees: int = config.GBT_TREES, extract: DataFrame | None = None) -> tuple[PipelineModel, DataFrame, str]:
    """Train on the training part of the balanced split; save; return model, test rows, path.

    Without ``model_path`` the model is saved as a new version under
    :func:`default_model_root`; an existing model is never overwritten. ``extract`` may pass rows
    that were read elsewhere.
    """
    extract = extract if extract is not None else read_datos_modelo(spark, source_dir)
    split = materialize(split_rows(balanced_rows(extract)))
    model = fit_churn_model(labelled(extract), split.where(F.col("parte") == "train"), trees)
    path = model_path or f"{default_model_root(spark, source_dir)}/{time.time_ns()}"
    model.write().save(path)
    return model, split.where(F.col("parte") == "test"), path


def saved_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> PipelineModel:
    """The model at ``model_path``, or the newest one saved for ``source_dir``.

    When none exists yet, one is trained and saved once.
    """
    path = model_path or _newest_saved(spark, default_model_root(spark, source_dir))
    if path is None or not path_exists(spark, path):
        _, _, path = train_and_save(spark, source_dir, model_path)
    return PipelineModel.load(path)


def risk_report_rows(flagged: DataFrame, recall: DataFrame, key: str = "codigoPrograma") -> DataFrame:
    """Report lines: ``recall NN.N`` at position 0, then each flagged code in ascending order."""
    head = recall.select(F.lit(0).cast("bigint").alias("orden"),
                         F.format_string("recall %.1f", F.round(F.col("recall"), 2) * 100).alias("texto"))
    lines = with_position(flagged.select(key), [key], "orden", 1) \
        .select("orden", F.col(key).cast("string").alias("texto"))
    return head.unionByName(lines)


def write_risk_report(lines: DataFrame, out_dir: str, run_date: dt.date | None = None) -> str:
    """Write the report as one text file under ``out_dir/desertores<date>.txt``; returns the folder.

    Its files hold the lines in order, the first file the first lines.
    """
    path = dated_path(out_dir, "desertores", "txt", run_date)
    lines.orderBy("orden").select("texto").write.mode("errorifexists").text(path)
    return path


# ----------------------------------------------------------------------------- jobs

def train_churn_classifier(spark: SparkSession, source_dir: str, model_path: str | None = None,
                           trees: int = config.GBT_TREES) -> DataFrame:
    """Train and save the churn model; return each test row with its label and prediction."""
    model, test, _ = train_and_save(spark, source_dir, model_path, trees)
    return score(model, test).select("codigoPrograma", "etiqueta", "prediccion")


def score_with_saved_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the active extract rows with the saved model, without retraining."""
    model = saved_model(spark, source_dir, model_path)
    active = labelled(read_datos_modelo(spark, source_dir)).where(F.col("etiqueta") == 0)
    return score(model, active).select("codigoPrograma", "prediccion", "probabilidad")


def score_prepared_features(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                            run_date: dt.date | None = None, trees: int = config.GBT_TREES,
                            csv_path: str | None = None) -> DataFrame:
    """Train on the prepared extract, report test metrics and list active codes predicted to churn.

    The extract is the table in ``source_dir``, or the CSV file at ``csv_path``. Writes ``metrics`` (recall,
    f1, auc) and ``class_distribution`` of the test part and the dated text report under ``output_dir``;
    returns the distinct flagged codes.
    """
    out = output_dir or fresh_dir(spark, "score_prepared_features")
    extract = read_datos_modelo(spark, source_dir) if csv_path is None else stored(read_features_csv(spark, csv_path))
    model, test, _ = train_and_save(spark, source_dir, f"{out}/model", trees, extract)
    tested = stored(score(model, test).select("etiqueta", "prediccion"))
    metrics = classification_metrics(tested, "etiqueta", "prediccion")
    class_distribution(tested, "prediccion", {0: config.LABEL_ACTIVE, 1: config.LABEL_INACTIVE}) \
        .write.mode("errorifexists").parquet(f"{out}/class_distribution")
    metrics.write.mode("errorifexists").parquet(f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    flagged = flagged_codes(score(model, labelled(extract).where(F.col("etiqueta") == 0)),
                            "codigoPrograma", "etiqueta", "prediccion")
    flagged.write.mode("errorifexists").parquet(f"{out}/flagged")
    flagged = spark.read.parquet(f"{out}/flagged")
    write_risk_report(risk_report_rows(flagged, metrics), out, run_date)
    return flagged
