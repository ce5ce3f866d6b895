import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bootlace.llm.scoring import packed, score_texts, unpacked

HELD_OUT = "doc_id % 3 = 0"


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def brute_force(rows, strengths):
    """Recursive probabilities from counts in plain Python."""
    counts = Counter()
    for doc_id, text in rows:
        if doc_id % 3:
            own = tokens(text)
            for n in range(1, len(strengths) + 2):
                counts.update(tuple(own[i : i + n]) for i in range(len(own) - n + 1))
    single = [c for g, c in counts.items() if len(g) == 1]
    total, kinds = sum(single), len(single)

    def chance(words):
        if len(words) == 1:
            return (counts[words] + 1) / (total + kinds + 1)
        strength = strengths[len(words) - 2]
        return (counts[words] + strength * chance(words[1:])) / (counts[words[:-1]] + strength)

    out = []
    for doc_id, text in rows:
        own = tokens(text)
        base = sum(math.log10(chance((w,))) for w in own)
        score = sum(math.log10(chance(tuple(own[max(0, i - len(strengths)) : i + 1]))) for i in range(len(own)))
        out.append((doc_id, doc_id % 3 == 0, len(own), sum(counts[(w,)] > 0 for w in own), total, base, score))
    return sorted(out)


def made_up_rows():
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(["The", "a", "b", "cat", "É", "sat.", f"n{i}"], rng.integers(0, 30)))) for i in range(60)]
    return [*rows, (61, None), (62, ""), (63, "a b " * 700), (64, "the\tcat\nthe\x0bcat\xa0x"), (64, "the cat")]


@pytest.mark.parametrize("strengths", [(300.0,), (2.0,), (20.0, 3.0), (20.0, 5.0, 1.5)])
def test_equals_recursive_probabilities(spark, strengths):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    got = sorted(map(tuple, score_texts(docs, HELD_OUT, strengths, block_tokens=200).collect()))
    want = brute_force(rows, strengths)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert np.allclose([r[5:] for r in got], [r[5:] for r in want], rtol=1e-9)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(3, "a b"), (6, None)], "doc_id long, text string")
    assert score_texts(docs.limit(0), HELD_OUT).count() == 0
    # nothing to learn from: every token has the one chance left
    assert [tuple(r)[2:] for r in score_texts(docs, HELD_OUT).orderBy("doc_id").collect()] == [(3, 0, 0, 0.0, 0.0), (1, 0, 0, 0.0, 0.0)]


def test_word_context_helps_on_held_out_texts(spark, mid_dir):
    scores = score_texts(spark.read.parquet(f"{mid_dir}/documents.parquet"), "pmod(crc32(cast(doc_id AS string)), 7) = 2")
    base, score = scores.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.95 * base


def test_packed_values_come_back():
    values = np.array([0, 1, 2**63, 2**64 - 1], np.uint64)
    assert unpacked(packed(values)).tolist() == values.tolist()
    assert len(unpacked(packed(values[:0]))) == 0


def test_two_words_before_count(spark):
    rows = [(3 * i + 1, text) for i, text in enumerate(["p b c", "q b d"] * 40)] + [(0, "p b c"), (3, "q b c")]
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), HELD_OUT).collect()}
    assert scores[0] > scores[3] + 0.5
