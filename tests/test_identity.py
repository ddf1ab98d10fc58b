"""Holder identity groups against a brute-force union-find over the same rows."""

import pytest

from churnlens.operators.components import connected_components
from churnlens.plans import identity
from churnlens.plans.contracts import clean_family_rows
from churnlens.sources.tables import read_programas


def brute_force_groups(rows):
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    first_seen = {}
    for i, r in enumerate(rows):
        for attr in ("id", "name"):
            v = r[attr]
            if v is None or (attr == "name" and v == "SIN INFORMACION"):
                continue
            key = (attr, v)
            if key in first_seen:
                parent[find(i)] = find(first_seen[key])
            else:
                first_seen[key] = i
    members = {}
    for i in range(len(rows)):
        members.setdefault(find(i), []).append(i)
    out = {}
    for idx in members.values():
        smallest = min(rows[i]["code"] for i in idx)
        for i in idx:
            out[(rows[i]["code"], rows[i]["status"])] = (smallest, len(idx))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_groups_match_brute_force(spark, folder, request):
    d = request.getfixturevalue(folder)
    clean = clean_family_rows(read_programas(spark, d)).collect()
    rows = [{"code": r.codigoPrograma, "status": r.EstadoActual, "id": r.idTomador, "name": r.tomador}
            for r in clean]
    expected = brute_force_groups(rows)
    got = {(r.codigoPrograma, r.EstadoActual): (r.grupo, r.filas_grupo)
           for r in identity.holder_identity_groups(spark, d).collect()}
    assert got == expected


def test_components_follow_long_chains(spark):
    # A chain a-b-c-... where each row shares one value with the next needs many rounds.
    n = 12
    data = [(i, f"id{i // 2}" if i % 2 == 0 else f"id{(i - 1) // 2}",
             f"n{(i + 1) // 2}") for i in range(n)]
    df = spark.createDataFrame(data, "k long, a string, b string")
    labels = {r.k: r.componente.label for r in connected_components(df, ["k"], "k", ["a", "b"]).collect()}
    assert set(labels.values()) == {0}
