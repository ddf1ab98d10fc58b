import pytest

from churnlens.plans import notes as N
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recent_notes_match_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_matches_sql(N.recent_observation_notes(spark, d), N.RECENT_OBSERVATION_NOTES_SQL, d)


def test_sentiment_labels(spark):
    scores = spark.createDataFrame(
        [(1, 0.6, 0.2), (2, 0.2, 0.6), (3, 0.5, 0.5), (4, None, 0.5)],
        "codigoPrograma long, negativo double, positivo double")
    got = {r.codigoPrograma: r.sentimiento for r in N.sentiment_labels(scores).collect()}
    assert got == {1: "1", 2: "2", 3: "0", 4: "0"}
