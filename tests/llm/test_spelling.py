import random
import re
from collections import Counter, defaultdict

import pytest

from bootlace.llm import spelling

LETTERS = "abcdefghijklmnopqrstuvwxyzß×ÿé"


def one_letter_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    front = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[front + (len(a) >= len(b)) :] == b[front + (len(b) >= len(a)) :]


def brute_force(texts, min_length=7, min_count=2, ratio=10):
    found = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found["".join(c.lower() if c.isascii() else c for c in run)] += 1
    words = {w: n for w, n in found.items() if len(w) >= min_length and n >= min_count}
    by_end = defaultdict(set)  # words of seven letters that differ in one share three at either end
    for w in words:
        for end in (w[:3], w[-3:]):
            by_end[end].add(w)
    near = {w: [v for v in by_end[w[:3]] | by_end[w[-3:]] if one_letter_apart(v, w)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= ratio * words[w] else None for w, f in form.items()}
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return rows


def misspelled(word, rng):
    at = rng.randrange(len(word) + 1)
    return word[:at] + rng.choice([*LETTERS, "", ""]) + word[at + rng.randrange(2) :]


def test_equal_to_comparing_all_words(spark):
    """Made-up words with repeated letters and syllables, misspelled up to three times over."""
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        word = "".join(rng.choice(["ab", "ba", "tion", "ent", "é", "aa", "ver"]) for _ in range(rng.randrange(3, 7)))
        for n in (400, 30, 3, 2):
            texts.append(f"{word}, " * n)
            texts += [f"{misspelled(word, rng)} " * rng.choice([1, 2, 2, 3]) for _ in range(6)]
            word = misspelled(word, rng)
    want = brute_force(texts)
    got = spelling.group_spellings(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert len(want) > 300 and sum(r[1] is not None and r[2] != r[1] for r in want) > 10
    assert set(map(tuple, got.collect())) == want


def test_equal_to_comparing_all_words_of_the_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = spelling.group_spellings(docs).collect()
    assert set(map(tuple, got)) == brute_force([r.text for r in docs.select("text").collect()])
    assert len({r.word for r in got}) == len(got)


def test_odd_rows(spark):
    long = "x" * 40_000
    rows = [(None, 1), ("", 1), ("short words", 1), (f"{long} {long}", 1), ("ÄPFELCHEN äpfelchen Äpfelchen ÄPFELCHEN", 1), ("aber1234567", 1)]
    got = spelling.group_spellings(spark.createDataFrame(rows, "text string, word int"))
    assert set(map(tuple, got.collect())) == brute_force([t for t, _ in rows])
    empty = spelling.group_spellings(spark.createDataFrame([], "text string"))
    assert empty.collect() == [] and empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_common_grams_are_lengthened():
    common = {"<ab": 9, "<abc": 9, "bcd": 2}
    assert spelling.split_grams("<abcdef>", common) == [(0, 5), (1, 4), (2, 6), (3, 6), (4, 7), (5, 8)]
    assert spelling.touched([(0, 5), (1, 4), (2, 5), (3, 6)]) == 4


def test_words_too_short_for_the_index_are_refused(spark):
    with pytest.raises(ValueError, match="letters"):
        spelling.group_spellings(spark.createDataFrame([], "text string"), min_length=5)
