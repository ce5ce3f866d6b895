from collections import Counter, defaultdict

import numpy as np
import pytest

from bootlace.llm.similar import runs_needed, similar_groups


def shingle_set(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(rows, threshold=0.8):
    """Class and number of links of each row, from all pairs."""
    sets = [shingle_set(t) for _, t in rows]
    root = list(range(len(rows)))
    links = Counter()

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9:
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    members = defaultdict(list)
    for i in range(len(rows)):
        members[find(i)].append(rows[i][0])
    least = {r: min((x for x in own if x is not None), default=None) for r, own in members.items()}
    return sorted(((rows[i][0], least[find(i)], links[i]) for i in range(len(rows))), key=str)


def made_up_texts(seed, groups=12, copies=9):
    """Invented texts with near copies at different distances."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(groups):
        base = [f"w{i}" for i in rng.integers(0, 5000, rng.integers(5, 120))]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.integers(0, 4)):
                own[rng.integers(0, len(own))] = f"x{rng.integers(0, 50)}"
            rows.append((len(rows), " ".join(own)))
    return rows


def groups_of(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted(map(tuple, similar_groups(docs, **settings).collect()), key=str)


@pytest.mark.parametrize("settings", [{}, {"small": 2, "part": 4}])
def test_equals_all_pairs(spark, settings):
    # small buckets and parts make the recursion and the split comparison work
    rows = made_up_texts(3)
    assert groups_of(spark, rows, **settings) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(7, "one two three"), (3, "One, two; three!"), (3, "One, two; three!"), (None, "one two three"), (4, None), (5, ""), (6, "?!"), (9, "one two")]
    rows += [(20 + i, "long " * 3000 + "tail") for i in range(3)]
    assert groups_of(spark, rows) == brute_force(rows)


def test_repeated_and_null_ids_keep_their_links(spark):
    rows = made_up_texts(8, groups=6, copies=6)
    rows = [(None if i % 3 == 0 else i % 4, text) for i, text in rows]
    assert groups_of(spark, rows) == brute_force(rows)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, "x")], "doc_id long, text string, class_id int, paths string")
    assert similar_groups(docs.limit(0)).count() == 0
    assert [tuple(r) for r in similar_groups(docs).collect()] == [(1, 1, 0)]


def test_runs_reach_the_recall():
    assert (1 - 0.8**3) ** runs_needed(0.8, 3, 0.999) <= 0.001
