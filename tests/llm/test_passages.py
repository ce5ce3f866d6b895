import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bootlace.llm.benchmarks import find_leaks
from bootlace.llm.passages import remove_repeats, shared_passages
from bootlace.llm.text import words


def invented(rng, n):
    return [f"w{i}" for i in rng.integers(0, 100_000, n)]


def repeated_corpus(seed=0):
    """Invented texts in which some passages of 50 to 90 words repeat, and the
    words of each document that another one has too."""
    rng = np.random.default_rng(seed)
    passages = [invented(rng, n) for n in (50, 51, 64, 90)]
    rows, marks = [], {}
    for i in range(60):
        before, after = invented(rng, rng.integers(0, 120)), invented(rng, rng.integers(0, 120))
        if i % 3 == 0:
            own = passages[i % 4]
            marks[i] = (len(before), len(before) + len(own))
            rows.append((i, " ".join(before + own + after)))
        else:
            rows.append((i, " ".join(before + after)))
    return rows, marks


def test_finds_exactly_the_shared_passages(spark):
    rows, marks = repeated_corpus()
    rows.append((100, " ".join(["again"] * 400)))  # repeats itself only
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, seed string").repartition(5)
    found = {r.doc_id: [tuple(p) for p in r.passages] for r in shared_passages(docs).collect()}
    assert found == {i: [span] for i, span in marks.items()}


def test_one_copy_stays(spark):
    rows, marks = repeated_corpus(1)
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
    left = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert shared_passages(remove_repeats(docs)).count() == 0
    first = {}
    for i, (low, high) in marks.items():
        words = dict(rows)[i].split()
        kept = first.setdefault(tuple(words[low:high]), i) == i
        want = words if kept else words[:low] + words[high:]
        assert (left[i].text.split() if i in left else []) == want
    assert all(r.n_chars == len(r.text) for r in left.values())


def test_one_of_many_copies_stays(spark):
    rng = np.random.default_rng(2)
    passage = invented(rng, 60)
    docs = [(i, " ".join(invented(rng, 40) + passage + invented(rng, 40))) for i in rng.permutation(600).tolist()]
    left = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(6)).collect()
    assert len(left) == 600
    assert [r.doc_id for r in left if " ".join(passage) in r.text] == [0]


def test_common_phrase_inside_rarer_passages(spark):
    rng = np.random.default_rng(3)
    phrase = invented(rng, 45)
    docs = [invented(rng, 40) + phrase + invented(rng, 40) for _ in range(400)]
    want = {}
    for i in range(0, 40, 2):  # pairs that share the 15 words before the phrase too
        before = invented(rng, 15)
        for k in (i, i + 1):
            docs[k][25:40] = before
            want[k] = [(25, 85)], [(25, 85)] if k > i else []
    rows = [(i, " ".join(docs[i])) for i in rng.permutation(400).tolist()]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    assert {r.doc_id: ([tuple(p) for p in r.passages], [tuple(p) for p in r.repeats]) for r in found} == want


def every_window(rows, size=50):
    """Words of each document in a run of ``size`` that another one has, and those that one of smaller id has."""
    texts = {i: words(pa.array([t])).hash.tolist() for i, t in rows if t}
    owners = defaultdict(set)
    for i, own in texts.items():
        for at in range(len(own) - size + 1):
            owners[tuple(own[at : at + size])].add(i)
    out = {}
    for i, own in texts.items():
        shared, repeated = set(), set()
        for at in range(len(own) - size + 1):
            having = owners[tuple(own[at : at + size])]
            if len(having) > 1:
                shared.update(range(at, at + size))
                if min(having) < i:
                    repeated.update(range(at, at + size))
        if shared:
            out[i] = shared, repeated
    return out


def covered(spans):
    return {at for span in spans for at in range(span.start, span.end)}


@pytest.mark.parametrize("batch", ["10000", "7"])
def test_equals_comparison_of_every_window(spark, small_dir, batch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").dropDuplicates(["doc_id"])
    rows = [tuple(r) for r in docs.collect()]
    rows += [(-1, "again " * 300), (-2, "x y " + "again " * 90), (-3, "one two three " * 70), (-4, "two three one " * 40 + "end")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {r.doc_id: (covered(r.passages), covered(r.repeats)) for r in shared_passages(spark.createDataFrame(rows, docs.schema)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == every_window(rows)


def test_rows_without_an_id_come_last(spark):
    text = " ".join(f"t{i}" for i in range(80))
    docs = spark.createDataFrame([(None, "before " + text), (7, text), (None, "other " + text)], "doc_id long, text string")
    assert sorted((r.doc_id is None, len(r.passages), len(r.repeats)) for r in shared_passages(docs).collect()) == [(False, 1, 0), (True, 1, 1), (True, 1, 1)]
    assert sorted(r.text for r in remove_repeats(docs).collect()) == ["before", "other", text]


def test_odd_passage_rows(spark):
    text = " ".join(f"t{i}" for i in range(80))
    rows = [(1, text), (1, text), (2, None), (None, None), (3, ""), (4, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert shared_passages(docs).count() == 0  # repeated rows are one document
    assert remove_repeats(docs).count() == len(rows)
    assert shared_passages(docs.limit(0)).count() == 0


def test_leaks_are_found_in_changed_surroundings(spark):
    rng = np.random.default_rng(4)
    items = [(i, " ".join(invented(rng, 20 + 7 * i))) for i in range(8)]
    docs, want = [], set()
    for i, (item_id, text) in enumerate(items):
        words = text.split()
        docs.append((i, " ".join(invented(rng, 30) + words + invented(rng, 30))))
        want.add((i, item_id))
        if len(words) > 60:  # one changed word leaves more than 0.8 of the shingles
            changed = [*words[:1], "other", *words[2:]]
            docs.append((100 + i, " ".join(changed).upper()))
            want.add((100 + i, item_id))
        docs.append((200 + i, " ".join(invented(rng, 20) + words[: len(words) // 2])))
    docs += [(300, None), (301, ""), (302, " ".join(invented(rng, 3000)))]
    benchmark = spark.createDataFrame([*items, (50, None), (51, "too short")], "item_id long, text string")
    table = spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, similarity double")
    assert {(r.doc_id, r.item_id) for r in find_leaks(table, benchmark).collect()} == want
    assert {(r.doc_id, r.item_id) for r in find_leaks(table, benchmark, items_per_pass=3).collect()} == want
    assert find_leaks(table, benchmark.limit(0)).count() == find_leaks(table.limit(0), benchmark).count() == 0


def test_nearly_all_changed_items_are_found(spark, mid_dir):
    """Windows of given texts whose last tenth is replaced stay above the threshold."""
    texts = [re.findall("[A-Za-z0-9]+", r.text or "") for r in spark.read.parquet(f"{mid_dir}/documents.parquet").orderBy("doc_id").collect()]
    items = [words[:80] for words in texts if len(words) >= 80]
    assert len(items) > 50
    rng = np.random.default_rng(8)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(invented(rng, 30) + w[:73] + invented(rng, 37))) for i, w in enumerate(items)], "doc_id long, text string")
    found = {r.doc_id for r in find_leaks(docs, benchmark).where("doc_id = item_id").collect()}
    assert len(found) >= 0.95 * len(items)
