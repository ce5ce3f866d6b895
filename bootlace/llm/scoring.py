"""Log-probabilities of texts under a smoothed n-gram model of the corpus.

Counts of n-grams grow with the corpus, so no task holds them all. The corpus is
cut into blocks of about half a million tokens. Each block gets the corpus counts
of its own n-grams, builds from them the part of the model that its texts can
reach, an automaton with failure arcs, and reads its texts through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bootlace.llm.stored import stored
from bootlace.llm.text import run_hashes, slices, words

#: Token that closes every text.
END = np.uint64(0x1F83D9ABFB41BD6B)
#: Weight of the shorter context, in tokens, for pairs and for triples of words.
STRENGTHS = (300.0, 3.0)
#: Tokens that one traversal reads one after the other; longer texts are read in several at once.
LANE = 128
BUCKET_NGRAMS = 500_000
#: Bits of an n-gram's hash beyond those that number all tokens of the corpus.
SPARE_BITS = 20
SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def packed(values: np.ndarray) -> bytes:
    """Unsigned values in as few bytes each as the largest needs, after one byte that
    tells how many. Bytes of equal place lie side by side, which compresses well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view("<u8").ravel()


def rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Large rows one at a time."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """Tokens of whole documents, with the end token, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, 0
        held: list[tuple[np.ndarray, ...]] = []
        ids: list[pa.Array] = []

        def block() -> pa.RecordBatch:
            tokens, lengths, train = (np.concatenate(x) for x in zip(*held, strict=True))
            kinds, place = np.unique(tokens, return_inverse=True)
            doc_ids = pa.chunked_array(ids).to_pylist()
            values = [number], [len(tokens)], [doc_ids], [lengths], [train], [packed(np.diff(kinds, prepend=np.uint64(0)))], [zstandard.compress(packed(place))]
            kind = pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary()
            names = ["block", "n_tokens", "doc_ids", "lengths", "train", "words", "places"]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kind, strict=True)], names)

        for batch in slices(batches):
            found = words(batch.column("text"), normalised=False)
            lengths = np.diff(found.first) + 1
            tokens = np.full(lengths.sum(), END)
            tokens[np.arange(len(found.hash)) + found.row] = found.hash
            held.append((tokens, lengths, batch.column("train").to_numpy(zero_copy_only=False).astype(bool)))
            ids.append(batch.column("doc_id"))
            size += len(tokens)
            if size >= block_tokens:
                yield block()
                number, size = number + 1, 0
                held.clear()
                ids.clear()
        if held:
            yield block()

    kinds = "block long, n_tokens long, doc_ids array<long>, lengths array<long>, train array<boolean>, words binary, places binary"
    return docs.mapInArrow(run, kinds)


class Ngrams:
    """Distinct n-grams of a block by length: sorted hashes, the last token of one
    occurrence of each, and which n-gram ends at each token."""

    def __init__(self, row: dict, order: int):
        self.lengths = np.array(row["lengths"], np.int64)
        self.train = np.repeat(np.array(row["train"], bool), self.lengths)
        self.tokens = np.cumsum(unpacked(row["words"]))[unpacked(zstandard.decompress(row["places"]))]
        self.end = np.cumsum(self.lengths)
        since = np.arange(len(self.tokens)) - np.repeat(self.end - self.lengths, self.lengths)
        self.hashes: list[np.ndarray] = []
        self.last: list[np.ndarray] = []
        self.at: list[np.ndarray] = []
        for size in range(1, order + 1):
            own = np.flatnonzero(since >= size - 1)
            runs = run_hashes(self.tokens, size)[own - size + 1]
            by_hash = np.argsort(runs)
            runs = runs[by_hash]
            new = np.ones(len(runs), bool)
            new[1:] = runs[1:] != runs[:-1]
            at = np.full(len(self.tokens), -1, np.int32)
            at[own[by_hash]] = np.cumsum(new) - 1
            self.hashes.append(runs[new])
            self.last.append(own[by_hash[new]].astype(np.int32))
            self.at.append(at)


def hash_bits(size: int, corpus_tokens: int) -> int:
    """Bits by which n-grams are told apart: all 64 for single tokens, whose counts are exact.
    Longer ones share theirs with another one in a million times, however large the corpus is."""
    return 64 if size == 1 else min(64, corpus_tokens.bit_length() + SPARE_BITS)


def _asked(blocks: DataFrame, order: int, buckets: int, corpus_tokens: int) -> DataFrame:
    """N-grams of each block with their training counts, cut by hash into ``buckets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows(batch):
                grams = Ngrams(row, order)
                for size, (hashes, at) in enumerate(zip(grams.hashes, grams.at, strict=True), 1):
                    counts = np.bincount(at[grams.train & (at >= 0)], minlength=len(hashes))
                    bits = hash_bits(size, corpus_tokens)
                    hashes = hashes >> np.uint64(64 - bits)
                    edges = np.array([(k << bits) // buckets for k in range(buckets)], np.uint64)
                    cuts = [*np.searchsorted(hashes, edges).tolist(), len(hashes)]
                    full = [k for k in range(buckets) if cuts[k] < cuts[k + 1]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([size] * len(full), pa.int32()),
                            pa.array(full, pa.int32()),
                            pa.array([row["block"]] * len(full), pa.int64()),
                            pa.array([packed(np.diff(hashes[cuts[k] : cuts[k + 1]], prepend=edges[k])) for k in full], pa.binary()),
                            pa.array([packed(counts[cuts[k] : cuts[k + 1]]) for k in full], pa.binary()),
                        ],
                        ["size", "bucket", "block", "hashes", "counts"],
                    )

    return blocks.mapInArrow(run, "size int, bucket int, block long, hashes binary, counts binary")


def _total(asked: pa.Table, buckets: int, corpus_tokens: int) -> pa.Table:
    """Corpus counts of the n-grams in one bucket, in the order in which each block gave them."""
    bits = hash_bits(asked.column("size")[0].as_py(), corpus_tokens)
    edge = np.uint64((asked.column("bucket")[0].as_py() << bits) // buckets)
    parts = [np.cumsum(unpacked(x)) + edge for x in asked.column("hashes").to_pylist()]
    counts = np.concatenate([unpacked(x) for x in asked.column("counts").to_pylist()])
    hashes, inverse = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.bincount(inverse, weights=counts, minlength=len(hashes)).astype(np.int64)
    cuts = np.cumsum([len(x) for x in parts])[:-1]
    answers = [packed(x) for x in np.split(total[inverse], cuts)]
    none = [0] * (len(parts) - 1)
    return pa.table(
        {
            "size": asked.column("size"),
            "bucket": asked.column("bucket"),
            "block": asked.column("block"),
            "totals": pa.array(answers, pa.binary()),
            "kinds": pa.array([int((total > 0).sum()), *none], pa.int64()),
            "tokens": pa.array([int(total.sum()), *none], pa.int64()),
        }
    )


class BackoffAutomaton:
    """The smoothed model over one block's n-grams.

    State 0 has no context; every other state is an n-gram of the training
    texts that can be a context. An arc reads a word, adds its log10 probability
    after the state's words, and leads to the longest state that ends there. A
    state without an arc for a word passes on to the state without its
    first word, over a failure arc that weighs what smoothing leaves for unseen words.
    """

    def __init__(self, grams: Ngrams, totals: list[np.ndarray], train_tokens: int, kinds: int, strengths: tuple[float, ...]):
        order = len(totals)
        self.words = len(grams.hashes[0]) + 1
        self.unseen = -np.log10(train_tokens + kinds + 1)
        state = [np.where(t > 0, 1, 0) for t in totals[:-1]]
        before = 1
        for own in state:
            own[own > 0] = before + np.arange(own.sum())
            before = max(before, int(own.max(initial=0)) + 1)
        self.fail, self.fail_weight = np.zeros(before, np.int64), np.zeros(before)
        keys, weights, targets = [], [], []
        chance: np.ndarray | None = None
        for size in range(1, order + 1):
            total, last = totals[size - 1], grams.last[size - 1]
            word = grams.at[0][last]
            if size == 1:
                chance, source = (total + 1) / (train_tokens + kinds + 1), np.zeros(len(total), np.int64)
            else:
                context, shorter = grams.at[size - 2][last - 1], grams.at[size - 2][last]
                strength = strengths[size - 2]
                chance = (total + strength * chance[shorter]) / (totals[size - 2][context] + strength)
                source = state[size - 2][context]
            if size < order:
                own = state[size - 1]
                target = own
                some = own > 0
                self.fail_weight[own[some]] = np.log10(strengths[size - 1] / (total[some] + strengths[size - 1]))
                if size > 1:
                    self.fail[own[some]] = state[size - 2][grams.at[size - 2][last[some]]]
            else:
                target = state[size - 2][grams.at[size - 2][last]] if order > 1 else np.zeros(len(total), np.int64)
            seen = total > 0
            keys.append((source * self.words + word)[seen])
            weights.append(np.log10(chance[seen]))
            targets.append(target[seen])
        keys, weights, targets = (np.concatenate(x) for x in (keys, weights, targets))
        by_key = np.argsort(keys)
        self.keys, self.weights, self.targets = keys[by_key], weights[by_key], targets[by_key]

    def read(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next state and added log-probability of each traversal for its next word."""
        state, added = state.copy(), np.zeros(len(state))
        todo = np.arange(len(state))
        while len(todo):
            key = state[todo] * self.words + word[todo]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[arc] == key if len(self.keys) else np.zeros(len(todo), bool)
            own = todo[there]
            added[own] += self.weights[arc[there]]
            state[own] = self.targets[arc[there]]
            todo = todo[~there]
            lost = state[todo] == 0
            added[todo[lost]] += self.unseen
            todo = todo[~lost]
            added[todo] += self.fail_weight[state[todo]]
            state[todo] = self.fail[state[todo]]
        return state, added

    def score(self, word: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
        """Log10 probability of each text, read from left to right.

        A long text is read in parts side by side. Each part first reads the
        ``order - 1`` words before it, which leads to the state that the whole reading has there.
        """
        parts = -(-lengths // LANE)
        text = np.repeat(np.arange(len(lengths)), parts)
        start = np.cumsum(lengths) - lengths
        offset = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * LANE
        begin, stop = start[text] + offset, start[text] + np.minimum(offset + LANE, lengths[text])
        by_size = np.argsort(begin - stop, kind="stable")
        text, begin, stop = text[by_size], begin[by_size], stop[by_size]
        state, score = np.zeros(len(text), np.int64), np.zeros(len(text))
        for step in range(1 - order, LANE):
            live = np.flatnonzero(begin + step >= start[text]) if step < 0 else np.arange(np.searchsorted(begin - stop, -step))
            if not len(live):
                continue
            state[live], added = self.read(state[live], word[begin[live] + step])
            if step >= 0:
                score[live] += added
        return np.bincount(text, weights=score, minlength=len(lengths))


def score_texts(docs: DataFrame, held_out: str, strengths: tuple[float, ...] = STRENGTHS, block_tokens: int = 500_000) -> DataFrame:
    """Log10 probability of every text under an n-gram model of those
    for which the SQL condition ``held_out`` is false.

    Tokens are what stands between white space, with A-Z lower-cased, and one end
    token for each text. ``strengths`` has one weight for each n-gram length from two on;
    the probability after a context seen n times is smoothed with that of the shorter
    context as if that had been seen so many times more, and the shortest is
    add-one smoothed over all training words and one unseen word.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (by single tokens alone) and
    ``score``. Null and empty texts have the end token alone. Repeated rows count,
    and are returned, as often as they occur; a null ``held_out`` counts as held out.
    Other columns are ignored. No rows give no scores.
    """
    order = len(strengths) + 1
    flagged = docs.select("doc_id", "text", (~F.coalesce(F.expr(held_out), F.lit(True))).alias("train"))
    blocks = stored(_blocks(flagged, block_tokens), "token-blocks")
    tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    buckets = 1 + tokens // BUCKET_NGRAMS
    asked = _asked(blocks, order, buckets, tokens)
    answer_schema = "size int, bucket int, block long, totals binary, kinds long, tokens long"
    answers = stored(asked.groupBy("size", "bucket").applyInArrow(lambda x: _total(x, buckets, tokens), answer_schema), "ngram-totals")
    kinds, train_tokens = answers.where("size = 1").agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows(batch):
                grams = Ngrams(row, order)
                by_size: list[list[np.ndarray]] = [[] for _ in range(order)]
                for answer in row["answers"]:
                    by_size[answer["size"] - 1].append(unpacked(answer["totals"]).astype(np.int64))
                totals = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in by_size]
                automaton = BackoffAutomaton(grams, totals, train_tokens, kinds, strengths)
                word, start = grams.at[0], grams.end - grams.lengths
                count = totals[0][word]
                base = np.log10((count + 1) / (train_tokens + kinds + 1))
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(~np.array(row["train"], bool)),
                    pa.array(grams.lengths),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), start)),
                    pa.array(np.full(len(start), train_tokens, np.int64)),
                    pa.array(np.add.reduceat(base, start)),
                    pa.array(automaton.score(word, grams.lengths, order)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in SCORE_SCHEMA.split(", ")])

    # a block has as many answers as it asked for, so the list is bounded by the block
    own = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("size", "bucket", "totals"))).alias("answers"))
    return blocks.join(own, "block").mapInArrow(run, SCORE_SCHEMA)
