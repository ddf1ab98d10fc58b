"""Streaming jobs over export files that land in several steps, with restarts."""

import os

import pytest
from pyspark.sql import functions as F

from churnlens.plans import collections as G
from churnlens.plans import invoices as I
from churnlens.sources.tables import read_programas
from churnlens.streaming import exports as S
from tests.oracle import assert_matches_sql


def land_parts(spark, source, folder, parts, which):
    """Write the export's rows as ``parts`` files by hash of the row; only parts in ``which``."""
    rows = read_programas(spark, source).withColumn("_part", F.pmod(F.xxhash64("codigoPrograma", "fechaSolicitud", "EstadoActual"), F.lit(parts)))
    for p in which:
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"part{p}"))
        for name in os.listdir(os.path.join(folder, f"part{p}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"part{p}", name), os.path.join(folder, f"programas-{p}.parquet"))


JOBS = [
    (S.contract_export_stream, S.CONTRACT_EXPORT_STREAM_SQL),
    (S.invoice_summary_stream, I.INVOICE_SUMMARY_SQL),
    (S.collection_outcome_stream, G.COLLECTION_OUTCOME_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_stream_survives_restart_and_late_files(spark, odd, tmp_path, job, sql):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    land_parts(spark, odd, landing, 3, [0, 1])
    job(spark, landing, output_dir=out, files_per_batch=1)
    land_parts(spark, odd, landing, 3, [2])
    result = job(spark, landing, output_dir=out, files_per_batch=1)
    assert_matches_sql(result, sql, odd)


def test_stream_rerun_without_new_files_changes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    first = S.contract_export_stream(spark, sf001, output_dir=out, file_glob="programas.parquet")
    first = sorted(map(tuple, first.collect()))
    again = S.contract_export_stream(spark, sf001, output_dir=out, file_glob="programas.parquet")
    assert sorted(map(tuple, again.collect())) == first


@pytest.mark.parametrize("job", [j for j, _ in JOBS], ids=[j.__name__ for j, _ in JOBS])
def test_empty_landing_folder_gives_no_rows(spark, tmp_path, job):
    os.makedirs(tmp_path / "landing")
    assert job(spark, str(tmp_path / "landing"), output_dir=str(tmp_path / "out")).collect() == []
