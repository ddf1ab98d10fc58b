"""Periodic runs, vector search and fill-in-middle texts, against brute force on rows made up for the tests."""

import random
import re

import numpy as np
import pytest

from churnlens.llm import fill_in_middle, jobs, periodic_runs, vector_search

DOCS = "doc_id long, text string, runs string, n int"  # the last two clash with inner names


def docs(spark, texts: dict):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], DOCS)


def runs_by_brute_force(words: list, min_words: int = 6) -> list[tuple]:
    n, found, covered = len(words), [], set()
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            # A multiple of a smaller period covers the same stretch.
            if length >= max(min_words, 4 * q) and (start, length) not in covered:
                covered.add((start, length))
                found.append((start, length, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng = random.Random(4)
    texts = {0: None, 1: "", 2: " \n ", 3: "a b", 4: "x " * 6, 5: "x " * 5, 6: "É é\t" * 9, 7: "a b c d e f g " * 300 + "h"}
    for i in range(10, 400):
        words = rng.choices("ab" if i % 2 else "abcdefgh", k=rng.randint(1, 60))
        block = rng.choices("abc", k=rng.randint(1, 12))
        words[10:10] = (block * 9)[:rng.randint(1, 9 * len(block))]
        texts[i] = " ".join(words)
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = runs_by_brute_force(words)
        assert [tuple(r) for r in got[i].runs] == want
        dropped = {k for start, length, q in want for k in range(start + q, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_run_with_most_copies_is_reported_first(spark):
    text = "a b a b a b a b a " + "x y z " * 4 + "k " * 6 + "end " + "m " * 6
    [row] = jobs.run_digests(docs(spark, {1: text})).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (4, 21, 6, 1, 6000)
    [row] = jobs.run_digests(docs(spark, {1: "no runs"})).collect()
    assert (row.n_runs, row.start, row.exponent_milli) == (0, None, None)


def best_products(vectors: dict, query: int, k: int) -> list[tuple]:
    scores = [(-float(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query]
    return [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("shard_numbers", [1 << 21, 640])
def test_vector_search_equals_brute_force(spark, monkeypatch, shard_numbers):
    monkeypatch.setattr(vector_search, "SHARD_NUMBERS", shard_numbers)
    monkeypatch.setattr(vector_search, "ANNULUS", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8)) * 300
    vectors = {i: np.floor(centres[i % 6] + rng.normal(size=8) * 20).tolist() for i in range(600)}
    vectors |= {i: vectors[0] for i in range(600, 700)} | {i: [0.0] * 8 for i in range(700, 720)}
    odd = [(800, None), (801, [1.0, None]), (802, [float("nan")] * 8), (803, [float("inf")] * 8), (None, [9e9] * 8), (0, vectors[0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").selectExpr("*", "0 AS pivot", "0 AS id")
    got = vector_search.largest_products(table, table.where("vec_id % 50 = 0"), 5).collect()
    want = [row for q in sorted(vectors) if q % 50 == 0 for row in best_products(vectors, q, 5)]
    assert sorted(tuple(r) for r in got) == want


def test_vector_search_with_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [0.5, -0.25]), (1, [1.0]), (2, [float("nan")]), (3, [])], "vec_id long, embedding array<float>")
    vectors = vector_search.quantized(table)
    got = vector_search.largest_products(vectors, vectors.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 128.0 * 256), (0, 2, 3, 0.0)]
    assert vector_search.largest_products(vectors.limit(0), vectors, 5).isEmpty()
    assert vector_search.largest_products(vectors, vectors.limit(0), 5).isEmpty()


def test_texts_are_cut_between_units_and_restored(spark):
    rng = random.Random(6)
    parts = ["a", "Word", " ", "\n", "é", "中", "😀", "9", "<", "<S", ">", "longerword" * 3]
    texts = {i: "".join(rng.choices(parts, k=rng.randint(1, 900))) for i in range(300)}
    texts |= {900: None, 901: "", 902: "has <S> inside", 903: "x" * 5000, 904: "ab " * 30_000}
    table = docs(spark, texts)
    moved = fill_in_middle.fill_in_middle(table)
    got = {r.doc_id: r for r in moved.withColumn("back", fill_in_middle.restored("output", "form")).collect()}
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"} and got[902].form == got[900].form == "plain"
    for i, text in texts.items():
        text, row = text or "", got[i]
        units = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)] + [len(text)]
        assert row.back == text and row.n == len(units) - 1
        if row.form == "plain":
            assert (row.output, row.prefix_chars, row.middle_chars) == (text, None, None)
            continue
        a, b = row.prefix_chars, row.prefix_chars + row.middle_chars
        assert a in units and b in units
        prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
        assert row.output == (prefix + suffix if row.form == "psm" else suffix + prefix) + middle
    assert fill_in_middle.fill_in_middle(table.limit(0)).isEmpty() and periodic_runs.collapse_runs(table.limit(0)).isEmpty()


def test_equal_passages_fall_into_equal_chunks():
    rng = random.Random(8)
    passage, chunks = "".join(rng.choices("abcdefg hij", k=4000)), []
    for other in ("", "".join(rng.choices("xyz ", k=777))):
        text = other + passage
        ends = fill_in_middle.chunk_ends(text).tolist()
        chunks.append({text[a:b] for a, b in zip(ends, ends[1:]) if a >= len(other)})
    assert len(chunks[0]) > 5 and len(chunks[0] & chunks[1]) >= len(chunks[0]) - 1
