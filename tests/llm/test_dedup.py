"""Exact copies, near copies, repeated passages and benchmark leaks, against answers known by construction."""

import random
import re
from itertools import combinations

import pytest

from churnlens.llm import decontamination, exact_dedup, ngram_join, substring_dedup

DOCS = "doc_id long, text string, keep_id string, hashes int"  # the last two clash with inner names


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n)]


def table(spark, texts: dict):
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], DOCS)


def test_cuckoo_index_inserts_finds_deletes_and_grows():
    index = exact_dedup.CuckooIndex(buckets=2)
    digests = [random.Random(i).randbytes(32) for i in range(3000)]
    for i, d in enumerate(digests):
        assert index.find(d) is None
        index.insert([d, i])
    assert [index.find(d)[1] for d in digests] == list(range(3000))
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.find(d) is None for d in digests] == [i % 2 == 0 for i in range(3000)]


def test_exact_copies_keep_the_largest_id(spark):
    docs = table(spark, {1: "a", 2: "a", 3: "A", 4: None, 5: "", 6: "x" * 300_000})
    docs = docs.union(docs.where("doc_id = 2"))
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True)}


def test_withdrawn_texts_go_in_all_copies(spark):
    docs = table(spark, {1: "a", 2: "a", 3: "b"})
    got = exact_dedup.exact_duplicates(docs, withdrawn=table(spark, {9: "a"})).collect()
    assert {r.doc_id: r.kept for r in got} == {1: False, 2: False, 3: True}


def test_similarity_join_matches_brute_force(spark):
    texts = {}
    for group in range(12):
        base = words(group, 60)
        for copy in range(8):
            edited = list(base)
            for k in random.Random(100 * group + copy).sample(range(60), copy // 2):
                edited[k] = "changed"
            texts[10 * group + copy] = " ".join(edited)
    texts |= {500: None, 501: "", 502: "two words", 503: "Two, words!"}
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"\w+", (t or "").lower())
        n = min(5, len(w))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
    links = {i: set() for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    got = {r.doc_id: r for r in ngram_join.similar_documents(table(spark, texts)).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    assert all(got[a].class_id == got[b].class_id for a in links for b in links[a])
    assert got[500].class_id == 500 and got[503].class_id == 502


def test_blocks_of_a_large_bucket_are_compared_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    base = words(1, 80)
    texts = {i: " ".join([*base, f"end{i}"]) for i in range(20)}
    assert {(r.class_id, r.n_links) for r in ngram_join.similar_documents(table(spark, texts)).collect()} == {(0, 19)}


def test_bands_reach_the_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.999, 128)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 128


def test_pasted_passage_is_removed_where_it_comes_later(spark):
    sentence = lambda seed: " ".join(words(seed, 9)) + ". "
    passage = "".join(sentence(s) for s in range(50, 57))
    texts = {1: sentence(1) + passage + sentence(2), 2: " ".join(words(3, 5)) + " " + passage + sentence(4), 3: sentence(5), 4: None}
    docs = table(spark, texts)
    found = substring_dedup.repeated_passages(docs)
    rows = found.collect()
    assert [(r.doc_id, r.first_doc_id) for r in rows] == [(2, 1)]
    assert texts[2][rows[0].start:rows[0].end].strip() in passage
    cut = {r.doc_id: r.text for r in substring_dedup.remove_passages(docs, found).collect()}
    assert cut[1] == texts[1] and cut[4] is None
    assert cut[2] == texts[2][:rows[0].start] + texts[2][rows[0].end:]


def test_short_lines_are_removed_where_they_come_later(spark):
    texts = {1: "One line.\nAll rights reserved.\nx", 2: "Other\nall rights  reserved.\nend", 3: "all rights reserved here"}
    rows = substring_dedup.repeated_passages(table(spark, texts)).collect()
    assert [(r.doc_id, texts[2][r.start:r.end], r.words, r.first_doc_id) for r in rows] == [(2, "all rights  reserved.", 3, 1)]


@pytest.mark.parametrize("mark", [" ", ", "])
def test_passages_inside_lines_are_found_whole(spark, mark):
    texts, pasted = {}, {}
    for i, n in enumerate([20, 21, 25, 33, 60, 150]):
        passage = mark.join(words(100 + i, n))
        texts[2 * i] = " ".join(words(200 + i, 7)) + " " + passage + " " + " ".join(words(300 + i, 7))
        texts[2 * i + 1] = " ".join(words(400 + i, 12)) + " " + passage + " " + " ".join(words(500 + i, 3))
        pasted[2 * i + 1] = (passage, n, 2 * i)
    texts[90] = " ".join(["again"] * 50)
    once = 50 - substring_dedup.WINDOW  # one window stays
    rows = substring_dedup.repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id: (texts[r.doc_id][r.start:r.end], r.words, r.first_doc_id) for r in rows} == pasted | {
        90: (" ".join(["again"] * once), once, 90)}


def test_repeated_lines_and_runs_are_covered_as_by_brute_force(spark):
    rng, pool, docs = random.Random(11), [words(700 + k, 5 + 3 * k) for k in range(20)], {}
    for i in range(150):
        parts = [words(1000 + i, 15)]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(pool), [rng.choice([".", "\n"])], words(rng.randint(0, 10**6), rng.randint(1, 9))]
        docs[i] = " ".join(w for part in parts for w in part)
    cut = {i: [] for i in docs}
    for r in substring_dedup.repeated_passages(table(spark, docs)).collect():
        cut[r.doc_id].append((r.start, r.end))
    lines, runs, several = set(), set(), 0
    for i, text in docs.items():
        gone = lambda a, b: all(any(s <= k < e for s, e in cut[i]) for k in (a, b - 1))
        found = [(m.group(), *m.span()) for m in re.finditer(r"[^\s.]+", text)]
        new_lines, new_runs = set(), set()
        for line in re.finditer(r"[^\n]+", text):
            body = " ".join(re.findall(r"[^\s.]+", line.group()))
            if body:
                first = re.search(r"[^\s.]", line.group()).start()
                assert body not in lines or gone(line.start() + first, line.start() + first + 1)
                new_lines.add(body)
        for k in range(len(found) - 19):
            run = tuple(w for w, _, _ in found[k:k + 20])
            several += run in runs
            assert run not in runs or all(gone(a, b) for _, a, b in found[k:k + 20])
            new_runs.add(run)
        lines |= new_lines
        runs |= new_runs
    assert several > 500


@pytest.mark.parametrize("replaced,found", [((), True), ((10,), True), ((4, 20), True), (tuple(range(0, 40, 3)), False)])
def test_leaks_are_found_although_words_are_replaced(spark, replaced, found):
    item = words(7, 40)
    leaked = ["other" if k in replaced else w for k, w in enumerate(item)]
    docs = table(spark, {1: " ".join([*words(8, 30), *leaked, *words(9, 30)]), 2: " ".join(words(10, 90)), 3: None})
    bench = spark.createDataFrame([(5, " ".join(item).upper()), (6, "short text"), (7, None)], "item_id long, text string")
    got = decontamination.contaminated_documents(docs, bench, block_hashes=40).collect()
    assert [(r.doc_id, r.item_id) for r in got] == ([(1, 5)] if found else [])


def test_replaced_words_never_hide_a_short_benchmark_text(spark):
    items = {8: (words(71, 8), 1), 10: (words(72, 10), 2), 15: (words(73, 15), 3)}
    texts, want = {}, {}
    for size, (item, replaced) in items.items():
        for places in combinations(range(size), replaced):
            i = len(texts)
            quoted = ["other" if k in places else w for k, w in enumerate(item)]
            texts[i], want[i] = " ".join([*words(100 + i, 9), *quoted, *words(900 + i, 9)]), size
    bench = spark.createDataFrame([(size, " ".join(item)) for size, (item, _) in items.items()], "item_id long, text string")
    got = decontamination.contaminated_documents(table(spark, texts), bench).collect()
    assert {r.doc_id: r.item_id for r in got} == want and len(got) == len(want)


def test_partial_and_shifted_leaks_are_found(spark):
    item = words(7, 40)
    leaks = {1: item[:30], 2: [*item[:19], "inserted", *item[19:]], 3: item[:20] + item[21:], 4: item[5:12], 5: item[:9] + ["more"] + item[9:18]}
    docs = table(spark, {i: " ".join([*words(20 + i, 30), *leak, *words(30 + i, 30)]) for i, leak in leaks.items()})
    bench = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.agreement for r in decontamination.contaminated_documents(docs, bench).collect()}
    assert got == {1: 30 / 40, 2: 1.0, 3: 39 / 40, 5: 18 / 40}


def test_empty_tables_give_empty_results(spark):
    none = table(spark, {1: "a"}).limit(0)
    assert exact_dedup.exact_duplicates(none).isEmpty()
    assert ngram_join.similar_documents(none).isEmpty()
    assert substring_dedup.repeated_passages(none).isEmpty()
    assert decontamination.contaminated_documents(none, none.selectExpr("doc_id AS item_id", "text")).isEmpty()


def test_rows_that_share_ids_or_texts_are_judged_apart(spark):
    long, near = " ".join(words(1, 60)), " ".join([*words(1, 60), "more"])
    rows = [(1, "a"), (2, "a"), (1, "b"), (3, "c"), (3, "c"), (None, "d"), (None, "d"), (4, None), (5, ""), (1, long), (6, near)]
    docs = spark.createDataFrame([(i, t, "x", n) for n, (i, t) in enumerate(rows)], DOCS)
    plain = lambda df: sorted(((r.doc_id or -1, r.text or "") for r in df.collect()))
    kept = exact_dedup.one_of_each_text(docs)
    assert kept.columns == docs.columns
    assert plain(kept) == [(-1, "d"), (1, "b"), (1, long), (2, "a"), (3, "c"), (5, ""), (6, near)]
    assert plain(ngram_join.one_of_each_group(kept)) == [(-1, "d"), (1, "b"), (1, long), (2, "a"), (3, "c"), (5, "")]
    bench = spark.createDataFrame([(1, long)], "item_id long, text string")
    assert plain(decontamination.clean_documents(kept, bench)) == [(-1, "d"), (1, "b"), (2, "a"), (3, "c"), (5, "")]


def test_near_copy_of_the_second_text_of_an_id_is_linked(spark):
    first, second = words(1, 60), words(2, 60)
    docs = spark.createDataFrame([(1, " ".join(first)), (1, " ".join(second)), (3, " ".join([*second, "end"]))], "doc_id long, text string")
    assert {(r.doc_id, r.class_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()} == {(1, 1, 1), (3, 1, 1)}


def test_short_benchmark_texts_are_found_word_for_word(spark):
    item = words(7, 7)
    docs = table(spark, {1: " ".join([*words(8, 30), *item, *words(9, 30)]), 2: " ".join([*item[:3], "other", *item[4:]]), 3: " ".join(item[:4]), 4: None})
    bench = spark.createDataFrame([(5, " ".join(item)), (6, " ".join(item[:4])), (7, "a b c")], "item_id long, text string")
    got = decontamination.contaminated_documents(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.agreement) for r in got} == {(1, 5, 1.0), (1, 6, 1.0), (3, 6, 1.0)}
