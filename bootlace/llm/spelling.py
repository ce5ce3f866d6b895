"""Spelling variants: words of a corpus that differ by one letter, and the common form of each.

Words are found through an index of grams of variable length. Short grams that
many words have are lengthened letter by letter, so that no gram of the index is
both short and common. One wrong letter can only touch the grams that lie over
it. A word of which one letter touches at most k grams thus shares one of any
k + 1 of its grams with each near word, and only its k + 1 rarest are looked up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bootlace.llm.stored import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHORTEST, LONGEST = 3, 5
#: Marks before and after a word, so that its ends are part of grams.
START, END = "<", ">"


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts: runs of A-Z, a-z and U+00C0 to
    U+00FF, with A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def common_grams(words: DataFrame, size: int = 50_000) -> dict[str, int]:
    """Grams that more than one in ``size`` letters of the words begin, with their counts.

    There are fewer than ``size`` of each length, however many words there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = [f"{START}{word}{END}" for word in batch.column("word").to_pylist()]
            counts = Counter(word[i : i + q] for word in marked for q in range(SHORTEST, LONGEST + 1) for i in range(len(word) - q + 1))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["gram", "n"])

    counts = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    return {r["gram"]: r["n"] for r in counts.where(F.col("n") > letters / size).collect()}


def split_grams(word: str, common: dict[str, int]) -> list[tuple[int, int]]:
    """Where the grams of a marked word begin and end: one at each place, lengthened while it is common."""
    grams = []
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end < min(start + LONGEST, len(word)) and word[start:end] in common:
            end += 1
        grams.append((start, end))
    return grams


def touched(grams: list[tuple[int, int]]) -> int:
    """The most grams that lie over one letter. Only the last few to begin before it can."""
    return max(sum(end > at for _, end in grams[max(0, at - LONGEST + 1) : at + 1]) for at in range(len(grams)))


def lookups(word: str, common: dict[str, int]) -> list[str]:
    """Keys of which every near word has one too.

    One wrong letter leaves everything before it or everything behind it as it is, so
    a gram is looked up together with the word's beginning, and together with its end.
    """
    word = f"{START}{word}{END}"
    grams = split_grams(word, common)
    rarest = sorted(grams, key=lambda g: (common.get(word[slice(*g)], 0), word[slice(*g)], g))[: touched(grams) + 1]
    return sorted(({word[:end] for _, end in rarest} | {word[start:] for start, _ in rarest}) - {word})


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of words that differ by one inserted, deleted or replaced letter, with their counts.

    ``words`` has distinct words of at least five letters and their count ``n``.
    """
    common = words.sparkSession.sparkContext.broadcast(common_grams(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array([lookups(word, common.value) for word in batch.column("word").to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), keys], ["word", "n", "keys"])

    index = words.mapInArrow(run, "word string, n long, keys array<string>")
    index = stored(index.select("word", "n", F.explode("keys").alias("key")), "gram-index")
    a = index.select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = index.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    one_off = (F.col("a") < F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b, "key").where(one_off).select("a", "a_n", "b", "b_n").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and the last of the forms that one reaches from it, given each word's next ``form``.

    Each round doubles the steps taken. A form is ten times as common as its word, so
    no chain has more than 18 steps.
    """
    ends = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ends = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return ends


def group_spellings(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of at least ``min_length`` letters and ``min_count`` occurrences with its common form.

    Returns ``word``, its near word of most occurrences as ``form`` (of equals the first in
    code-point order) if that has ``ratio`` times as many, else null, ``root``, the last form that
    one reaches from it or the word itself, its occurrences ``n``, the number ``n_near`` of
    near words, and the form's occurrences ``form_n``. Null and empty texts have no
    words. Repeated rows count each time. Columns other than ``text`` are ignored.
    """
    if min_length + 3 - SHORTEST <= LONGEST or ratio < 2:
        raise ValueError(f"words need more than {LONGEST + SHORTEST - 3} letters, and forms twice the occurrences at least")
    words = stored(count_words(docs, min_length, min_count), "words")
    pairs = near_words(words)
    sides = F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("form")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("form")).alias("near")),
    )
    near = pairs.select(F.inline(sides)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    is_form = -F.col("near.n") >= ratio * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("near.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("near.n")).alias("form_n"),
    )
    judged = stored(judged, "spellings")
    roots = follow(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
