"""CSV files, JSON cells, name matching, call lists and association tests, on rows made up for the tests."""

import datetime as dt
import glob
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schemas
from churnlens.functions import json_arrays as J
from churnlens.functions import probability
from churnlens.plans import associations, features, landing, members, reconciliation, retention
from churnlens.sources.reports import read_csv, write_csv, write_dated_csv
from churnlens.sources.tables import read_datos_modelo
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


def test_csv_gives_back_equal_values(spark, tmp_path):
    texts = [" a ", "", None, "two\nlines", "x\r\ny", 'say "hi"', '"', "\\", 'back\\"slash', ",", "\n", " ", "ñ é 😀", "\t", "null", "\\N", "#x"]
    rows = [(i, t, None if i % 3 else i / 7, dt.datetime(2023, 8, 27, 1, 2, 3, i) if i % 2 else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "n long, t string, x double, z timestamp_ntz")
    write_csv(df, f"{tmp_path}/a")
    assert sorted(read_csv(spark, f"{tmp_path}/a", df.schema).collect()) == sorted(df.collect())
    swapped = df.select("z", "t", F.lit("more").alias("other"), "x", "n")
    write_csv(swapped, f"{tmp_path}/b")
    assert sorted(read_csv(spark, f"{tmp_path}/b", df.schema).collect()) == sorted(df.collect())
    with pytest.raises(ValueError):
        read_csv(spark, f"{tmp_path}/a", T.StructType([T.StructField("absent", T.StringType())]))


def test_prepared_features_land_unchanged(spark, sf001, tmp_path):
    extract = read_datos_modelo(spark, sf001)
    path = write_dated_csv(extract, str(tmp_path), dt.date(2023, 8, 27), "extracto")
    assert_matches_sql(landing.land_prepared_features(spark, path), "SELECT * FROM datos_modelo", sf001)


@pytest.mark.parametrize("cell,valid,found", [
    ('[{"a":"1"},{"a":"2"}]', True, ["1", "2"]),
    ('[null,{"a":"1"},{"a":"2"},{"a":"3', False, ["1", "2"]),
    ('[{"a":{"b":{"c":{"d":1}}}},{"a":"2"},{"a":{"b":1}', False, ['{"b":{"c":{"d":1}}}', "2"]),
    ('[{"a":"1"}] [{"a":"2"}]', False, ["1"]),
    ('[{"a":"1"}] tail', False, ["1"]),
    ('[{"a":"x\ny"},{"a":"}', False, ["x\ny"]),
    ('[1,{"a":"1"}]', True, ["1"]),
    ("[]", True, []), ("", False, []), ("no", False, []), ('[{"a', False, []),
])
def test_json_cells_keep_every_complete_object(spark, cell, valid, found):
    c, schema = F.col("c"), T.ArrayType(T.StructType([T.StructField("a", T.StringType())]))
    [row] = spark.createDataFrame([(cell,)], "c string").select(J.is_json_array(c), J.complete_object_count(c), J.parse_array(c, schema)).collect()
    assert (row[0], row[1], [o.a for o in row[2]]) == (valid, len(found), found)


def test_rare_categories_count_holders_on_every_row(spark, odd):
    rows = members.normalized_members(spark.read.parquet(f"{odd}/inscritos.parquet")).collect()
    want = {}
    for r in rows:
        for field in ("profesion", "parentesco"):
            want.setdefault((field, r[field]), set()).update({r.NOMBRE_TOMADOR} - {None})
    got = {(r.campo, r.valor): r.titulares for r in members.rare_member_categories(spark, odd).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_names_match_whatever_their_spaces_and_case(spark):
    spaces = [" ", "  ", "\t", "\u00a0", "\u2003", "\u3000", "\u2028", "\x0b", "\x85"]
    holders = [(f"Ana{s}María {i}",) for i, s in enumerate(spaces)] + [("Exact Name",), (None,), (" ",), ("sin  informacion",), ("Peña",)]
    names = [(f" ANA MARIA {i}\u00a0",) for i in range(len(spaces))] * 2 + [("Exact Name",), ("exact name",), ("SIN INFORMACION",), ("",), (None,), ("Pena",)]
    got = reconciliation.reconciled_names(spark.createDataFrame(holders, "tomador string"), spark.createDataFrame(names, "NOMBRE_TOMADOR string"))
    assert sorted(map(tuple, got.collect())) == sorted((h, f" ANA MARIA {i}\u00a0", 1, 2) for i, (h,) in enumerate(holders[:len(spaces)]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_reconciliation_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_matches_sql(reconciliation.holder_name_reconciliation(spark, d), reconciliation.HOLDER_NAME_RECONCILIATION_SQL, d)


def test_call_list_has_every_flagged_contract_with_its_latest_note(spark):
    day, fields = dt.datetime(2023, 1, 1), {f.name: None for f in schemas.PROGRAMAS}
    row = lambda code, time, **more: tuple((fields | {"codigoPrograma": code, "fechaSolicitud": time} | more).values())
    notes = "01/02/2023 10:00 old\n03/02/2023 09:00 first \r\n03/02/2023 09:00 last \n99/99/2023 10:00 no date\nplain"
    rows = [row(1, day, tomador="older", valorUltimaCuota=5.0), row(1, day + dt.timedelta(1), tomador="b", valorUltimaCuota=9.0),
            row(1, day + dt.timedelta(1), tomador="a", valorUltimaCuota=7.0, Observaciones=notes), row(1, None, tomador="no time"),
            row(1, day + dt.timedelta(9), tomador="overflowed", unnamed_21="x"), row(2, day, valorUltimaCuota=1_200_000.0),
            row(3, day, valorUltimaCuota=70.0), row(5, day)]
    programas = spark.createDataFrame(rows, schemas.PROGRAMAS)
    flagged = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "codigoPrograma long")
    got = [(r.orden, r.codigoPrograma, r.tomador, r.valorUltimaCuota, r.ultimaNota)
           for r in retention.call_list(programas, flagged).orderBy("orden").collect()]
    assert got == [(1, 3, None, 70.0, None), (2, 1, "a", 7.0, "03/02/2023 09:00 last "), (3, 2, None, None, None), (4, 4, None, None, None)]


def test_tail_probabilities_match_tables():
    for k, x in ((1, 3.841459), (10, 18.307038), (100, 124.342113)):
        assert math.isclose(probability.chi2_upper_tail(x, k), 0.05, rel_tol=1e-5)
    for k, t in ((1, 12.706205), (10, 2.228139), (1000, 1.962339)):
        assert math.isclose(probability.t_two_sided(-t, k), 0.05, rel_tol=1e-5)
    assert probability.chi2_upper_tail(0, 3) == 1 and probability.t_two_sided(0.0, 5) == 1


def test_association_statistics_on_worked_rows(spark):
    # 2 x 2 table (20, 10 / 5, 15): chi-squared 50 * (20 * 15 - 10 * 5)^2 / (30 * 20 * 25 * 25) = 8.3333
    cells = [("a", 1)] * 20 + [("a", 0)] * 10 + [("b", 1)] * 5 + [("b", 0)] * 15
    rows = spark.createDataFrame([(v, "same", y, float(i % 5 + y), float("nan")) for i, (v, y) in enumerate(cells)], "v string, w string, y int, x double, z double")
    got = {r.campo: r for r in associations.chi_squared(rows, ["v", "w"], "y").collect()}
    assert math.isclose(got["v"].estadistico, 25 / 3) and got["v"].grados == 1 and got["w"].estadistico is None and got["w"].grados is None
    x = {y: [float(i % 5 + y) for i, (_, l) in enumerate(cells) if l == y] for y in (0, 1)}
    mean = {y: sum(v) / len(v) for y, v in x.items()}
    pooled = sum((a - mean[y]) ** 2 for y, v in x.items() for a in v) / 48
    got = {r.campo: r for r in associations.student_t(rows, ["x", "z"], "y").collect()}
    assert math.isclose(got["x"].estadistico, (mean[1] - mean[0]) / math.sqrt(pooled * (1 / 25 + 1 / 25))) and got["x"].grados == 48
    assert got["z"].estadistico is None


def test_association_covers_all_features(spark, odd):
    got = associations.churn_feature_association(spark, odd).collect()
    assert len({r.campo for r in got}) == len(got) == 27 and all(r.valorP is None or 0 <= r.valorP <= 1 for r in got)


def test_full_run_flags_active_contracts_and_writes_its_reports(spark, tiny, tmp_path):
    day = dt.date(2023, 8, 27)
    flagged = features.churn_risk_run(spark, tiny, f"{tmp_path}/run", day, trees=3)
    assert flagged.where("etiqueta != 0 OR prediccion != 1").count() == 0
    lines = [line for part in sorted(glob.glob(f"{tmp_path}/run/desertores{day}.txt/part-*")) for line in open(part).read().splitlines()]
    assert lines[0].startswith("recall ") and [int(x) for x in lines[1:]] == sorted({r.codigoPrograma for r in flagged.collect()})
    back = read_csv(spark, f"{tmp_path}/run/desertores{day}.csv", flagged.schema)
    assert sorted(back.collect(), key=str) == sorted(flagged.collect(), key=str)
