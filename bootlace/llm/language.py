"""Language identification: first the family, then the language within it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bootlace.llm.text import slices, text_bytes

#: Language codes of large families. A code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
CELLS = 2048
UNDETERMINED = "und"
#: Labelled texts of each language that a model is fitted on.
FITTED = 500
#: Texts with fewer letters say too little for their score to count against them.
JUDGED_LETTERS = 100
#: A large corpus holds good texts that score lower than any of a sample, so only ones far below it go.
MARGIN = 0.7
#: Texts of a large corpus that are fitted together; every labelled text is in one such block.
BLOCK = 1000
FOLDS = 5

_letter = np.array([chr(b).isalpha() if b < 128 else False for b in range(256)])
_code = np.array([ord(chr(b).lower()) if _letter[b] else b if b >= 128 else 32 for b in range(256)], np.uint32)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit-length counts of each text's one- to three-byte runs of letters,
    hashed to ``CELLS`` cells, and whether the text has any letter."""
    data, bounds = text_bytes(column)
    row = np.repeat(np.arange(len(column)), np.diff(bounds)) * CELLS
    one = _code[data]
    two = one[:-1] * np.uint32(257) + one[1:] if len(one) > 1 else one[:0]
    three = two[:-1] * np.uint32(257) + one[2:] if len(two) > 1 else one[:0]
    counts = np.zeros(len(column) * CELLS, np.float32)
    for order, grams in enumerate((one, two, three), 1):
        same = row[: len(grams)] == row[order - 1 :][: len(grams)]
        solid = same & ~((one[: len(grams)] == 32) & (one[order - 1 :][: len(grams)] == 32))
        cell = (grams[solid] * np.uint32(2654435761) + np.uint32(order * 40503)) >> np.uint32(21)
        counts += np.bincount(row[: len(grams)][solid] + cell, minlength=len(counts))
    counts = np.sqrt(counts.reshape(len(column), CELLS))
    lettered = np.zeros(len(column), bool)
    has = np.concatenate([[0], np.cumsum(_letter[data])])
    lettered = has[bounds[1:]] > has[bounds[:-1]]
    for i in np.flatnonzero(~lettered & (np.diff(bounds) > 0)).tolist():
        lettered[i] = any(c.isalpha() for c in column[i].as_py())
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12), lettered


def _support_vector_machine(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, steps: int = 120) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, classes weighted
    equally, by accelerated gradient steps."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32) * cost
    w = v = np.zeros(x.shape[1], np.float32)
    rate = 1.0 / (1.0 / cost + 2.0 * cost)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ v))
        new = v - rate * (v / cost - 2 * x.T @ (weight * sign * slack))
        v = new + step / (step + 3) * (new - w)
        w = new
    return w


class LanguageModel:
    """One-versus-one linear machines between families, and between the languages of each."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        family = np.array([FAMILY_OF.get(code, code) for code in languages])
        self.families = self._pairs(x, family)
        self.within = {name: self._pairs(x[family == name], languages[family == name]) for name in np.unique(family)}

    @classmethod
    def joined(cls, languages: Iterable[str], machines: dict[tuple[str, str, str], np.ndarray]) -> LanguageModel:
        """A model of ``languages`` from machines by (family, one, other), the family empty between families."""
        model, members = cls.__new__(cls), {}
        for code in sorted(languages):
            members.setdefault(FAMILY_OF.get(code, code), []).append(code)
        none = np.zeros(CELLS + 1, np.float32)

        def pairs(family: str, names: list[str]) -> tuple[list[str], np.ndarray]:
            found = [machines.get((family, a, b), none) for a, b in combinations(names, 2)]
            return names, np.array(found, np.float32).reshape(-1, CELLS + 1)

        model.families = pairs("", sorted(members))
        model.within = {family: pairs(family, names) for family, names in members.items()}
        return model

    def machines(self) -> Iterator[tuple[tuple[str, str, str], np.ndarray]]:
        for family, (names, weights) in [("", self.families), *self.within.items()]:
            yield from zip([(family, a, b) for a, b in combinations(names, 2)], weights)

    @staticmethod
    def _pairs(x: np.ndarray, labels: np.ndarray) -> tuple[list[str], np.ndarray]:
        names = np.unique(labels).tolist()
        machines = [
            _support_vector_machine(x[own], labels[own] == a) for a, b in combinations(names, 2) for own in [(labels == a) | (labels == b)]
        ]
        return names, np.array(machines, np.float32).reshape(-1, x.shape[1])

    @staticmethod
    def _choose(x: np.ndarray, names: list[str], machines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The name with most won pairs, and the mean confidence of its pairs."""
        if len(names) == 1:
            return np.zeros(len(x), np.int64), np.ones(len(x))
        first = 1 / (1 + np.exp(-4.0 * (x @ machines.T).astype(float)))
        wins, belief = np.zeros((len(x), len(names))), np.zeros((len(x), len(names)))
        for k, (a, b) in enumerate(combinations(range(len(names)), 2)):
            wins[:, a] += first[:, k] > 0.5
            wins[:, b] += first[:, k] <= 0.5
            belief[:, a] += first[:, k]
            belief[:, b] += 1 - first[:, k]
        belief /= len(names) - 1
        best = np.argmax(wins + belief / 2, axis=1)
        return best, belief[np.arange(len(x)), best]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        family, sure = self._choose(x, *self.families)
        out = np.empty(len(x), object)
        for k, name in enumerate(self.families[0]):
            own = np.flatnonzero(family == k)
            if len(own):
                language, surer = self._choose(x[own], *self.within[name])
                out[own] = np.array(self.within[name][0], object)[language]
                sure[own] *= surer
        return out, sure


def _sample(labelled: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Features, languages and numbers of letters of about ``rows`` texts of each language, or of
    all if there are fewer, drawn by a hash of each row. None without any."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    count = dict(usable.groupBy("lang").count().collect())
    if not count:
        return None
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    place *= F.create_map(*[F.lit(x) for pair in count.items() for x in pair])[F.col("lang")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, lettered = features(batch.column("text"))
            own = np.flatnonzero(lettered)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("lang").take(pa.array(own)),
                    batch.column("letters").take(pa.array(own)),
                    pa.array([r.astype(np.float16).tobytes() for r in x[own]], pa.binary()),
                ],
                ["lang", "letters", "x"],
            )

    drawn = usable.where(place < rows).select("lang", "text", letters().alias("letters"))
    table = drawn.mapInArrow(run, "lang string, letters int, x binary").orderBy("lang", "x").toArrow()
    if not table.num_rows:
        return None
    x = np.frombuffer(b"".join(table.column("x").to_pylist()), np.float16).reshape(-1, CELLS).astype(np.float32)
    return x, np.array(table.column("lang").to_pylist()), table.column("letters").to_numpy()


def letters() -> Column:
    """Number of letters of each text."""
    return F.length(F.regexp_replace("text", r"\P{L}+", ""))


def fit_languages(labelled: DataFrame, rows_per_language: int = FITTED) -> LanguageModel | None:
    """Fit on a sample of about ``rows_per_language`` texts of each language, or all
    if there are fewer, drawn by a hash of each row. Rows without a language or
    without letters are not used. None without any row."""
    sample = _sample(labelled, rows_per_language)
    return LanguageModel(*sample[:2]) if sample else None


def cross_scores(x: np.ndarray, languages: np.ndarray, folds: int = 5) -> np.ndarray:
    """Score of each text by a model of the other folds' texts, NaN if those lack its language."""
    fold = np.arange(len(x)) % folds
    out = np.full(len(x), np.nan)
    for k in range(folds):
        own = (fold == k) & np.isin(languages, languages[fold != k])
        if own.any():
            out[own] = LanguageModel(x[fold != k], languages[fold != k]).predict(x[own])[1]
    return out


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` between 0 and 1 to each row.

    Only ``text`` is looked at. Null texts and texts without a letter are ``und``
    with score 1; without a model every text is ``und`` with score 0. Existing columns
    of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, lettered = features(batch.column("text"))
            if shared.value is None:
                names, score = np.full(len(x), UNDETERMINED, object), np.where(lettered, 0.0, 1.0)
            else:
                names, score = shared.value.predict(x)
                names[~lettered], score[~lettered] = UNDETERMINED, 1.0
            columns = [*batch.columns, pa.array(names.tolist(), pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, f"{kinds}, lang_pred string, score double")


def fit_blocks(labelled: DataFrame, languages: Iterable[str], texts: int) -> list[LanguageModel]:
    """Models fitted on all ``texts`` labelled rows: one without each fold, and last one of all folds.

    Rows are dealt into blocks by a hash of their text, each block is fitted by itself, and
    each machine is the mean of the blocks' machines, weighted by the texts of its rarer side.
    """
    mixed = labelled.select("lang", "text", "fold", F.xxhash64("text").alias("place"))
    mixed = mixed.repartition(max(1, texts // (FOLDS * BLOCK)), "place").sortWithinPartitions("place", "lang")
    kinds = "fold int, family string, one string, other string, size double, w binary"

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[] for _ in range(FOLDS)]
        sums: dict[tuple, list] = {}

        def close(fold: int) -> None:
            names = np.concatenate([n for _, n in held[fold]])
            model = LanguageModel(np.concatenate([x for x, _ in held[fold]]), names)
            groups = np.array([FAMILY_OF.get(code, code) for code in names])
            for (family, a, b), w in model.machines():
                side = names if family else groups
                size = float(min((side == a).sum(), (side == b).sum()))
                total = sums.setdefault((fold, family, a, b), [0.0, np.zeros(CELLS + 1)])
                total[0] += size
                total[1] += size * w
            held[fold] = []

        for batch in slices(batches):
            x, lettered = features(batch.column("text"))
            names, folds = np.array(batch.column("lang").to_pylist(), str), batch.column("fold").to_numpy()
            for k in range(FOLDS):
                own = lettered & (folds == k)
                if own.any():
                    held[k].append((x[own], names[own]))
                if sum(len(n) for _, n in held[k]) >= BLOCK:
                    close(k)
        for k in range(FOLDS):
            if held[k]:
                close(k)
        rows = [(*key, size, w.tobytes()) for key, (size, w) in sums.items()]
        names = ["fold", "family", "one", "other", "size", "w"]
        types = [pa.int32(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    def add(table: pa.Table) -> pa.Table:
        size = sum(table.column("size").to_pylist())
        w = sum(np.frombuffer(part) for part in table.column("w").to_pylist())
        return table.slice(0, 1).drop_columns(["size", "w"]).append_column("size", pa.array([size])).append_column("w", pa.array([w.tobytes()], pa.binary()))

    parts = mixed.mapInArrow(fit, kinds).groupBy("fold", "family", "one", "other").applyInArrow(add, kinds).collect()
    models = []
    for left_out in [*range(FOLDS), None]:
        sums: dict[tuple, tuple] = {}
        for r in sorted(parts, key=lambda r: r["fold"]):
            if r["fold"] != left_out:
                size, w = sums.get((r["family"], r["one"], r["other"]), (0.0, 0.0))
                sums[r["family"], r["one"], r["other"]] = size + r["size"], w + np.frombuffer(r["w"])
        models.append(LanguageModel.joined(languages, {key: w / size for key, (size, w) in sums.items()}))
    return models


def lowest_score(labelled: DataFrame, models: list[LanguageModel]) -> float | None:
    """Lowest score of all labelled texts of ``JUDGED_LETTERS`` or more, each by the model without its fold."""
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, _ = features(batch.column("text"))
            folds = batch.column("fold").to_numpy()
            scores = [shared.value[k].predict(x[folds == k])[1] for k in np.unique(folds)]
            yield pa.RecordBatch.from_arrays([pa.array([min((float(s.min()) for s in scores), default=None)], pa.float64())], ["score"])

    return labelled.where(letters() >= JUDGED_LETTERS).select("text", "fold").mapInArrow(run, "score double").agg(F.min("score")).first()[0]


def recognised(docs: DataFrame) -> DataFrame:
    """Rows whose text is in one of the languages that the labelled ones are in.

    Null texts and texts without a letter go. So do texts of ``JUDGED_LETTERS`` or more
    that score below ``MARGIN`` of the lowest score of all labelled texts of that length, each
    scored by a model of others. Every labelled text counts for the model and for that bound:
    up to ``FITTED`` of each language are fitted at once, more in blocks. Without such
    labelled texts none goes by its score; without any labelled text none is recognised.
    Repeated rows are judged alike, and texts are read whole, however long.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    count = dict(labelled.groupBy("lang").count().collect())
    if not count:
        return docs.limit(0)
    if max(count.values()) <= FITTED:
        x, languages, size = _sample(labelled, FITTED)
        judged = cross_scores(x, languages)[size >= JUDGED_LETTERS]
        lowest, model = float(np.nanmin(judged)) if np.isfinite(judged).any() else None, LanguageModel(x, languages)
    else:
        folded = labelled.withColumn("fold", F.pmod(F.hash("text"), F.lit(FOLDS)))
        *others, model = fit_blocks(folded, count, sum(count.values()))
        lowest = lowest_score(folded, others)
    known = (F.col("lang_pred") != UNDETERMINED) & ((F.col("score") >= MARGIN * (lowest or 0.0)) | (letters() < JUDGED_LETTERS))
    return identify(docs, model).where(known).select(docs.columns)
