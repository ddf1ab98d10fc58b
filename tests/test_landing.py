import pytest

from churnlens.operators.keyed_tables import append_version, read_newest
from churnlens.plans import landing as L
from churnlens.sources.tables import read_programas
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_land_contract_export_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_matches_sql(L.land_contract_export(spark, d), L.LAND_CONTRACT_EXPORT_SQL, d)


def test_land_member_workbook_matches_sql(spark, odd):
    assert_matches_sql(L.land_member_workbook(spark, odd), L.LAND_MEMBER_WORKBOOK_SQL, odd)


@pytest.mark.parametrize("batches", [1, 3])
def test_contract_export_upsert_matches_sql(spark, odd, batches):
    assert_matches_sql(L.contract_export_upsert(spark, odd, batches=batches),
                       L.CONTRACT_EXPORT_UPSERT_SQL, odd)


def test_upsert_is_idempotent(spark, odd, tmp_path):
    target, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    batch = read_programas(spark, odd)
    L.upsert_export(batch, target, quarantine)
    first = sorted(map(tuple, L.read_status_table(spark, target).collect()))
    L.upsert_export(batch, target, quarantine)
    again = sorted(map(tuple, L.read_status_table(spark, target).collect()))
    assert first == again


def test_half_finished_write_loses_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.range(40).selectExpr("IF(id = 0, NULL, id) AS k", "'old' AS v")
    values = lambda: {r.k: r.v for r in read_newest(spark, table, rows.schema, ["k"]).collect()}
    append_version(rows, table)
    fresh = rows.selectExpr("k", "'new' AS v")
    append_version(fresh.where("k < 20"), table)  # all that got written before the job ended
    assert len(values()) == 40 and values()[None] == "old" and values()[5] == "new"
    append_version(fresh, table)
    assert len(values()) == 40 and set(values().values()) == {"new"}


def test_empty_export_gives_an_empty_table(spark, odd, tmp_path):
    target = str(tmp_path / "t")
    L.upsert_export(read_programas(spark, odd).limit(0), target, str(tmp_path / "q"))
    assert L.read_status_table(spark, target).collect() == []
