"""Hand-worked cases for the column functions and operators, on small built rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from churnlens import schemas
from churnlens.functions import json_arrays as J
from churnlens.functions import parsing as P
from churnlens.functions.text import clean_text, compact_label
from churnlens.operators.categories import fold_rare, frequency_table, with_text_codes
from churnlens.operators.dedup import keep_earliest
from churnlens.operators.imputation import impute_group_mean, repair_group_mean
from churnlens.operators.metrics import class_distribution, classification_metrics
from churnlens.operators.ordering import with_position
from churnlens.operators.sampling import smallest_by_hash, split_by_key, undersample
from churnlens.operators.scaling import standardize
from churnlens.plans.collections import attempt_rows
from churnlens.plans.invoices import invoice_rows, invoice_totals
from churnlens.plans.extract import ordinal_indexer


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_keep_earliest_nulls_last_and_null_status_group(spark):
    t = dt.datetime
    rows = [(1, "Activo - a", t(2023, 1, 5)), (1, "Activo - a", t(2023, 1, 2)),
            (1, "Activo - a", None), (1, "Inactivo - b", t(2023, 1, 9)),
            (2, None, None), (2, None, t(2023, 3, 1)), (3, "x", None)]
    df = spark.createDataFrame(rows, "k long, s string, t timestamp_ntz")
    got = sorted(keep_earliest(df, ["k", "s"], "t").collect(), key=lambda r: (r.k, str(r.s)))
    assert [(r.k, r.s, r.t) for r in got] == [
        (1, "Activo - a", t(2023, 1, 2)), (1, "Inactivo - b", t(2023, 1, 9)),
        (2, None, t(2023, 3, 1)), (3, "x", None)]


def test_shifted_cancellation_cells(spark):
    df = one_col(spark, [None, "2023-01-01 00:00:00", " ", "corrido", "12345", "04/12/2019",
                         "2023-02-30 10:00:00"])
    kept = [r.x for r in df.where(P.is_null_or_iso_datetime(F.col("x"))).collect()]
    assert kept == [None, "2023-01-01 00:00:00"]


def test_sentinel_nulling_is_case_sensitive(spark):
    df = one_col(spark, ["123", "CC123", "", "c123", None, "M9"])
    got = [r.y for r in df.select(P.null_sentinels(F.col("x"), "[CM]").alias("y")).collect()]
    assert got == ["123", None, None, "c123", None, None]


def test_payment_day_and_fee_parsing(spark):
    df = one_col(spark, ["2023-08-15 00:00:00", "2023-08-05", "Sin pago", None, "2023-02-30 00:00:00"])
    assert [r.d for r in df.select(P.payment_day(F.col("x")).alias("d")).collect()] == [15, 5, None, None, None]
    fees = one_col(spark, ["30600", "factura 12", "", "12.5", "abc", None])
    got = [r.v for r in fees.select(P.to_number(P.null_sentinels(F.col("x"), "factura")).alias("v")).collect()]
    assert got == [30600.0, None, None, 12.5, None, None]


def test_elapsed_days_floor(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2023, 1, 1, 23), t(2023, 1, 2, 1)), (t(2023, 1, 2, 1), t(2023, 1, 1, 23)),
                                (None, t(2023, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(P.elapsed_days(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [0, -1, None]


def test_status_pieces(spark):
    df = one_col(spark, ["Activo - Al día", "Inactivo", "Cerrada - Gestión - x", None])
    got = df.select(P.status_prefix(F.col("x")).alias("a"), P.status_rest(F.col("x")).alias("b"),
                    P.second_piece(F.col("x")).alias("c")).collect()
    assert [tuple(r) for r in got] == [("Activo", "Al día", "Al día"), ("Inactivo", None, None),
                                       ("Cerrada", "Gestión - x", "Gestión"), (None, None, None)]


def test_impute_group_mean_overwrites_both_fees(spark):
    rows = [(1, 1, 0, 100.0, 110.0), (2, 1, 0, 200.0, 230.0), (3, 1, 0, None, 500.0),
            (4, None, 0, None, 1.0), (5, None, 0, 7.0, 8.0)]
    df = spark.createDataFrame(rows, "k long, p int, m int, f1 double, f2 double")
    got = {r.k: (r.f1, r.f2) for r in impute_group_mean(df, ["p", "m"], "f1", ["f1", "f2"]).collect()}
    assert got == {1: (100.0, 110.0), 2: (200.0, 230.0), 3: (150.0, 280.0), 5: (7.0, 8.0)}


def test_repair_group_mean_includes_bad_values(spark):
    df = spark.createDataFrame([(i, 1, 0, v) for i, v in enumerate([10, 50, -30, 0, None])],
                               "k long, p int, m int, d long")
    got = {r.k: r.out for r in repair_group_mean(df, ["p", "m"], "d", F.col("d") > 0, "out").collect()}
    assert got == {0: 10.0, 1: 50.0, 2: 7.5, 3: 7.5, 4: 7.5}


@pytest.mark.parametrize("text,expected", [
    ("Ama de Casa", "ama casa"), ("No Identificada", "identificada"), ("Otros", ""),
    ("Técnico,  2do nivel_", "tecnico nivel"), ("más mas niño", "mas niño"),
    ("hijo hijo", "hijo hijo"), ("oficios\nvarios", "oficiosvarios"), (None, None),
    # Made up for the test: emoji and punctuation are removed, ñ and ü stay.
    ("¡Pingüino! 😀 _año_", "pingüino año"),
])
def test_clean_text(spark, text, expected):
    got = one_col(spark, [text]).select(clean_text(F.col("x")).alias("y")).first().y
    assert got == expected


def test_compact_labels(spark):
    df = one_col(spark, ["No Identificada", "Oficios Varios", "123"])
    got = df.select(compact_label(F.col("x")).alias("plan"),
                    compact_label(F.col("x"), "noIdentificada").alias("prof")).collect()
    assert [r.plan for r in got] == ["noIdentificado", "oficiosvarios", ""]
    assert [r.prof for r in got] == ["noIdentificado", "oficiosvarios", "noIdentificada"]


INVOICE = ('{"factura":"F1","valorTotalFacturaSinDescuento":1000,"valorTotalFacturaConDescuento":900,'
           '"cuota":"Contrato# 7-Cuota# 1","valorCuotaSinDescuento":1000,"valorCuotaConDescuento":900,'
           '"porcentajeDescuento":10,"valorDescuento":100,"periodoCuota":"01\\/02\\/2023 - 28\\/02\\/2023"}')


def test_invoice_parsing_whole_cut_and_empty(spark):
    cut = "[" + INVOICE + "," + INVOICE.replace("F1", "F2") + "," + INVOICE[:40]
    rows = [(7, "[" + INVOICE + "]"), (8, "[]"), (9, None), (10, cut), (11, INVOICE), (12, "garbage")]
    df = spark.createDataFrame(rows, "codigoPrograma long, Cuotas string")
    lines = invoice_rows(df).collect()
    by_code = {}
    for r in lines:
        by_code.setdefault(r.codigoPrograma, []).append(r)
    assert sorted(by_code) == [7, 10]
    r = by_code[7][0]
    assert (r.contrato, r.cuota, r.periodoInicial, r.periodoFinal) == (
        7, 1, dt.date(2023, 2, 1), dt.date(2023, 2, 28))
    assert [x.factura for x in by_code[10]] == ["F1", "F2"]
    counts = df.select("codigoPrograma", J.complete_object_count(F.col("Cuotas")).alias("n"),
                       J.is_json_array(F.col("Cuotas")).alias("ok")).collect()
    assert {r.codigoPrograma: (r.n, r.ok) for r in counts} == {
        7: (1, True), 8: (0, True), 9: (None, None), 10: (2, False), 11: (0, False), 12: (0, False)}


def test_invoice_totals_by_code(spark):
    lines = spark.createDataFrame(
        [(1, "a", 0.0, 0.0), (1, "b", 0.0, 0.0), (2, "c", 10.0, 50.0), (2, "d", 0.0, 0.0)],
        "codigoPrograma long, factura string, porcentajeDescuento double, valorDescuento double")
    got = {r.codigoPrograma: (r.qFacturas, r.promPercDesc, r.qDescOtorgado)
           for r in invoice_totals(lines).collect()}
    assert got == {1: (2, 0.0, 0), 2: (2, 5.0, 1)}


def test_attempt_parsing(spark):
    text = ('[{"Estado":"Cerrada - Gestión de recaudo exitosa","FechaEnvio":"2023-02-03T10:00:00",'
            '"fechaidealpago":"2023-02-01T00:00:00","Mensaje":"pagó, sin novedad"},'
            '{"Estado":"Cerrada","FechaEnvio":"Sin fecha","fechaidealpago":"2023-02-01T00:00:00","Mensaje":""},'
            '{"Estado":"Abierta","fechaidealpago":"2023-03-01T00:00:00","Mensaje":""}]')
    df = spark.createDataFrame([(1, text)], "codigoPrograma long, GestionesRecaudo string")
    got = attempt_rows(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.estado, r.comentario, r.Mensaje) == ("Cerrada", "Gestión de recaudo exitosa", "pagó, sin novedad")
    assert (r.fechaEnvio - r.fechaIdealPago).days == 2


def test_rare_folding_threshold_is_strict(spark):
    values = ["a"] * 197 + ["b"] * 2 + ["c"]
    df = one_col(spark, values)
    folded = fold_rare(df, ["x"], 0.01, "Otros").groupBy("x").count().collect()
    assert {r.x: r["count"] for r in folded} == {"a": 197, "b": 2, "Otros": 1}
    freq = {r.valor: r.filas for r in frequency_table(df, ["x"]).collect()}
    assert freq == {"a": 197, "b": 2, "c": 1}


def test_class_distribution_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0,)] * 7 + [(1,)], "p int")
    got = {r.clase: (r.conteo, r.porcentaje) for r in
           class_distribution(df, "p", {0: "Activo", 1: "Inactivo"}).collect()}
    assert got == {"Activo": (7, 88.0), "Inactivo": (1, 12.0)}


def test_ordinal_codes_follow_text_order(spark):
    df = one_col(spark, ["2", "10", "Otros", "abc", "2"])
    model = ordinal_indexer(["x"]).fit(df)
    got = [int(r["x__code"]) for r in model.transform(df).collect()]
    assert got == [1, 0, 2, 3, 1]


def test_undersample_and_split_counts(spark):
    rows = [(i, 0) for i in range(20)] + [(100 + i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "k long, y int")
    balanced = undersample(df, "y", 0, 42, ["k", "y"]).collect()
    assert sum(r.y == 1 for r in balanced) == 5 and sum(r.y == 0 for r in balanced) == 5
    split = split_by_key(spark.createDataFrame(balanced), "k", 0.3, 100).collect()
    assert sum(r.parte == "test" for r in split) == 3 and sum(r.parte == "train" for r in split) == 7


def test_hash_sample_handles_duplicates_and_oversized_requests(spark):
    # Repeated rows: copies are interchangeable, so the sample size stays exact.
    df = spark.createDataFrame([(1, "a")] * 4 + [(2, "b")] * 3, "k long, v string")
    assert smallest_by_hash(df, 5, 1).count() == 5
    assert smallest_by_hash(df, 50, 1).count() == 7
    assert smallest_by_hash(df, 0, 1).count() == 0


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, b double")
    got = standardize(df, df, ["a", "b"]).collect()
    assert [None if r.a is None else round(r.a, 6) for r in got] == [-1.224745, 0.0, 1.224745, None]
    assert [r.b for r in got] == [0.0, 0.0, 0.0, 0.0]


def test_classification_metrics(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 0)] * 4 + [(0, 1)] * 2
    df = spark.createDataFrame(rows, "y int, p int")
    m = classification_metrics(df, "y", "p").first()
    assert (round(m.recall, 6), round(m.f1, 6), round(m.auc, 6)) == (0.7, 0.70303, 0.708333)


def test_positions_are_dense_and_ordered(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        df = spark.createDataFrame([(k,) for k in [50, 3, 17, 8, 99, 1, 42]], "k long")
        got = [(r.orden, r.k) for r in with_position(df, ["k"]).orderBy("orden").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == list(enumerate(sorted([50, 3, 17, 8, 99, 1, 42]), start=1))


def test_features_csv_and_dated_outputs_round_trip(spark, tiny, tmp_path):
    from churnlens.sources.reports import read_features_csv, write_dated_csv
    from churnlens.sources.tables import read_datos_modelo
    extract = read_datos_modelo(spark, tiny)
    path = write_dated_csv(extract, str(tmp_path), dt.date(2023, 9, 3), stem="datos")
    assert path.endswith("datos2023-09-03.csv")
    back = read_features_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, extract.collect()))


def test_hash_sample_splits_a_dominant_group_of_copies(spark):
    # One group of identical rows holds most of the table; the sample stays exact.
    rows = [(7, "hot")] * 300 + [(i, "x") for i in range(100)]
    df = spark.createDataFrame(rows, "k long, v string").repartition(5)
    for n in (1, 150, 320, 399):
        got = smallest_by_hash(df, n, 3).collect()
        assert len(got) == n
        assert sum(r.v == "hot" for r in got) <= 300
    a = sorted(map(tuple, smallest_by_hash(df, 150, 3).collect()))
    b = sorted(map(tuple, smallest_by_hash(df.repartition(2), 150, 3).collect()))
    assert a == b


def test_sample_holds_the_smallest_hashes(spark):
    # About three hashes share their first 16 bits, so the boundary takes several steps.
    df = spark.range(200_000).withColumn("copy", F.lit(1)).unionByName(spark.range(50).withColumn("copy", F.lit(1)))
    hashes = lambda rows: sorted(r.h for r in rows.select(F.xxhash64(F.lit(3), "id", "copy").alias("h")).collect())
    unsigned = sorted(hashes(df), key=lambda h: h % (1 << 64))
    for n in (1, 2, 777, 100_001, 200_049):
        assert hashes(smallest_by_hash(df, n, 3)) == sorted(unsigned[:n])


def test_text_codes_of_many_values(spark):
    df = spark.range(3000).select("id", F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("a"),
                                  F.lit(None).cast("string").alias("b"), F.element_at(F.array(F.lit("é"), F.lit("Z"), F.lit("")), (F.col("id") % 3 + 1).cast("int")).alias("c"))
    order = {v: i for i, v in enumerate(sorted(str(i) for i in range(3000) if i % 7))}
    got = {r.id: (r.a, r.b, r.c) for r in with_text_codes(df, ["a", "b", "c"]).collect()}
    assert got == {i: (order.get(str(i), len(order)), 0, (2, 1, 0)[i % 3]) for i in range(3000)}
    assert with_text_codes(df.limit(0), ["a"]).isEmpty()
