"""How two tokenizers cut the same texts.

Tokens of both are lined up where both end at the same byte. Between two such
ends lies a group: the shortest run of tokens of either that covers the same
bytes. Tokens whose bytes overlap are linked, and the number of links that a
pair of ids has in the whole corpus tells how firmly the two belong together,
as needed to move embeddings or scores from one vocabulary to the other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bootlace.llm.stored import stored
from bootlace.llm.text import slices
from bootlace.llm.tokens import JOINED, shared_definition

#: A word with the white space before it. Words are cut apart before a space, line feed or tab only.
WORD = re.compile(r"\s*\S+(?:[^\S \n\t]\s*\S+)*")
ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, pairs array<long>, times array<int>"
)
_ready: dict[bytes, WordAligner] = {}


def _ended(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a token of either side ends at each byte."""
    sides = np.zeros((2, 1 + max(a_ends.max(initial=0), b_ends.max(initial=0))), bool)
    sides[0, a_ends] = sides[1, b_ends] = True
    return sides[0], sides[1]


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[list[int], list[int]]:
    """How many tokens of either side end at or before each byte where both sides end."""
    a, b = _ended(a_ends, b_ends)
    common = np.flatnonzero(a & b)
    return np.cumsum(a)[common].tolist(), np.cumsum(b)[common].tolist()


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the tokens that share bytes, and where their common bytes end. No
    token ends inside the common bytes of two, so each end of a token stands for one pair."""
    a, b = _ended(a_ends, b_ends)
    ends = np.flatnonzero(a | b)
    return (np.cumsum(a) - a)[ends], (np.cumsum(b) - b)[ends], ends


def _byte_of_letter() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable bytes
    for themselves, the others for the letters from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _flat(lists: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def split_words(text: str) -> list[str]:
    """The words of a text with a space before it; white space at its end stays with the last one."""
    text = " " + text
    body = text.rstrip()
    if not body:
        return [text]
    words = WORD.findall(body)
    words[-1] += text[len(body) :]
    return words


class WordAligner:
    """Lines up the tokens of a byte-level BPE (a) and of a piece model (b), word by word.

    Both always end where a word ends, so each distinct word is encoded and
    lined up once. That holds if the first never joins white space to the word
    before it, and is checked for the pieces of the second.
    """

    def __init__(self, definition: str, model: bytes, max_words: int = 300_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(definition)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model)
        letters = _byte_of_letter()
        vocabulary = self._a.get_vocab()
        self._a_bytes = {i: bytes(letters.get(c, 0) for c in token) for token, i in vocabulary.items()}
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(re.search(r"[^▁]▁|[\n\t]", p) for p in pieces):
            raise ValueError("the piece model has pieces that cross the start of a word")
        self._a_size = np.zeros(max(self._a_bytes) + 1, np.int64)
        self._a_size[list(self._a_bytes)] = list(map(len, self._a_bytes.values()))
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._b_size = np.array(list(map(len, self._b_bytes)))
        digits = np.array(list(map(str, range(max(len(self._a_size), len(pieces))))), "S")
        self._n_digits = np.char.str_len(digits)
        #: The decimal digits of each id, with room for a mark behind them.
        self._digits = digits.astype(f"S{digits.itemsize + 1}").view(np.uint8).reshape(len(digits), -1)
        self._max_words = max_words
        self._number: dict[str, int] = {}
        self.groups: list[str] = []
        #: Per word: tokens of a, tokens of b, groups, links, and whether its bytes differ.
        self.counts = np.zeros((0, 5), np.int64)
        self._links = np.zeros(0, np.int64)
        self._bounds = np.zeros(1, np.int64)
        #: Whether a later batch had the word too.
        self._again = np.zeros(0, bool)

    def _forget(self) -> None:
        """Forget the words that one batch alone had, or all if too many would stay."""
        kept = self._again if self._again.sum() <= self._max_words // 2 else np.zeros(len(self._again), bool)
        self._number = {word: at for at, word in enumerate(compress(self._number, kept))}
        self.groups = list(compress(self.groups, kept))
        self._links = self._links[np.repeat(kept, self.counts[:, 3])]
        self.counts = self.counts[kept]
        self._bounds = np.concatenate([[0], np.cumsum(self.counts[:, 3])])
        self._again = np.zeros(len(self.groups), bool)

    def _fits(self, texts: list[str], a: list[list[int]], b: list[list[int]]) -> list[bool]:
        """Which texts the tokens of both sides spell out."""
        sides = (a, self._a_bytes), (b, self._b_bytes)
        return [all(b"".join(map(of.__getitem__, ids[at])) == text.encode() for ids, of in sides) for at, text in enumerate(texts)]

    def _written(self, a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[str, np.ndarray]:
        """All groups as text, each with a semicolon behind it, and where the text of each begins and the last ends."""
        a_size, b_size = np.diff(a_cuts), np.diff(b_cuts)
        ids, mark = np.empty(len(a_ids) + len(b_ids), np.int64), np.full(len(a_ids) + len(b_ids), ord(","), np.uint8)
        ids[np.arange(len(a_ids)) + np.repeat(b_cuts[:-1], a_size)] = a_ids
        ids[np.arange(len(b_ids)) + np.repeat(a_cuts[1:], b_size)] = b_ids
        mark[a_cuts[1:] + b_cuts[:-1] - 1] = ord("|")
        mark[a_cuts[1:] + b_cuts[1:] - 1] = ord(";")
        letters, size = self._digits[ids], self._n_digits[ids]
        letters[np.arange(len(ids)), size] = mark
        return letters[letters > 0].tobytes().decode(), np.concatenate([[0], np.cumsum(size + 1)])[a_cuts + b_cuts]

    def _learn(self, words: list[str], joined: int = JOINED) -> None:
        """Encode new words on both sides, ``joined`` of them as one text, and line up their tokens, all in one row.

        A word has the same tokens behind any other that does not end in white space.
        The words of a text that the tokens do not spell out are encoded alone.
        """
        rows = [words[at : at + joined] for at in range(0, len(words), joined)]
        texts = list(map("".join, rows))
        a = [e.ids for e in self._a.encode_batch_fast(texts, add_special_tokens=False)]
        # the model itself puts a space before what it encodes
        b = self._b.encode([t[1:] if t[0] == " " else t for t in texts], num_threads=1)
        b = [ids if t[0] == " " else ids[1:] for t, ids in zip(texts, b, strict=True)]
        same = self._fits(texts, a, b)
        if not all(same):
            a, b = (list(compress(side, same)) for side in (a, b))
            if joined > 1:
                self._learn([w for row, fits in zip(rows, same, strict=True) if not fits for w in row], 1)
                words = list(chain.from_iterable(compress(rows, same)))
        fits = np.array(same) if joined == 1 else np.ones(len(words), bool)
        a_ids, b_ids = _flat(a), _flat(b)
        a_ends, b_ends = np.cumsum(self._a_size[a_ids]), np.cumsum(self._b_size[b_ids])
        a_cuts, b_cuts = (np.array([0, *cuts]) for cuts in shared_ends(a_ends, b_ends))
        a_at, b_at, link_ends = overlaps(a_ends, b_ends)

        ends = np.cumsum(np.fromiter((len(w.encode()) for w in words), np.int64, len(words)) * fits)
        sides = [np.searchsorted(of, ends, side="right") for of in (a_ends, b_ends, a_ends[a_cuts[1:] - 1], link_ends)]
        counts = np.diff(np.array(sides), prepend=0).T
        text, begins = self._written(a_ids, b_ids, a_cuts, b_cuts)
        starts, stops = begins[sides[2] - counts[:, 2]], begins[sides[2]]
        self._number.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        self.groups += [text[i:j] for i, j in zip(starts.tolist(), np.maximum(starts, stops - 1).tolist(), strict=True)]
        self.counts = np.concatenate([self.counts, np.column_stack([counts, ~fits])])
        self._links = np.concatenate([self._links, a_ids[a_at] << 32 | b_ids[b_at]])
        self._bounds = np.concatenate([[0], np.cumsum(self.counts[:, 3])])
        self._again = np.concatenate([self._again, np.zeros(len(words), bool)])

    def words(self, texts: list[str]) -> list[list[int]]:
        """Numbers of the words of each text with a space before it; an empty text has none."""
        if len(self._number) > self._max_words:
            self._forget()
        found = [split_words(text) if text else [] for text in texts]
        distinct = set().union(*found)
        fresh = distinct.difference(self._number)
        self._again[[self._number[word] for word in distinct - fresh]] = True
        last = {words[-1] for words in found if words and words[-1][-1].isspace()} & fresh
        for new, joined in ((fresh - last, JOINED), (last, 1)):
            if new:
                self._learn(list(new), joined)
        return [list(map(self._number.__getitem__, words)) for words in found]

    def summary(self, words: list[int]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The counts of some words, their distinct linked id pairs, as a * 2**32 + b, and how many links each has."""
        number, times = np.unique(np.array(words, np.int64), return_counts=True)
        size = self._bounds[number + 1] - self._bounds[number]
        after = np.cumsum(size)
        pairs = self._links[np.arange(after[-1] if len(after) else 0) + np.repeat(self._bounds[number] - after + size, size)]
        pairs, place = np.unique(pairs, return_inverse=True)
        return (times @ self.counts[number]).tolist(), pairs, np.bincount(place, np.repeat(times, size), len(pairs)).astype(np.int32)


def _aligner(definition: Broadcast, model: Broadcast) -> WordAligner:
    """The aligner of this worker process, which keeps it for later tasks."""
    key = model.value + definition.value.encode()
    if key not in _ready:
        _ready.clear()
        _ready[key] = WordAligner(definition.value, model.value)
    return _ready[key]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, block_pairs: int = 1 << 20) -> DataFrame:
    """Line up the tokens of every text by two tokenizer files.

    Returns per row of ``docs`` its ``doc_id``, the number of tokens of either side,
    groups and links, and ``groups`` as ``a1,a2|b1;a3|b2,b3``. ``pairs``, ``times``
    and ``block`` are for :func:`count_links`. A text that is null or empty, or
    whose bytes one side does not give back, has no tokens and null ``groups``. Repeated
    rows and ids are taken as they come; other columns are ignored.
    """
    definition = shared_definition(docs.sparkSession, byte_tokenizer)
    with open(piece_model, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in slices(batches):
            rows = []
            for words in aligner.words(batch.column("text").to_pylist()):
                counts, pairs, times = aligner.summary(words)
                if not words or counts[4]:
                    rows.append((0, 0, 0, 0, None, block, [], []))
                    continue
                rows.append((*counts[:4], ";".join(map(aligner.groups.__getitem__, words)), block, pairs, times))
                held += len(pairs)
                if held >= block_pairs:
                    block, held = block + 1, 0
            longs = pa.int64()
            kinds = longs, longs, longs, longs, pa.string(), longs, pa.list_(longs), pa.list_(pa.int32())
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            names = [part.split()[0] for part in ALIGNED_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(longs), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED_SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """Judge the links of each row by the links of the whole table.

    A pair of ids counts as often as it is linked anywhere. ``count_sum`` adds these counts
    over a row's links; ``n_best`` is the number of links whose count no other partner
    of their b id exceeds. All columns of ``aligned`` but ``pairs``, ``times``
    and ``block`` stay.

    Rows come in blocks. Only the distinct pairs of a block are looked up, so what
    is joined grows with the blocks, not with the links.
    """
    aligned = stored(aligned, "aligned")
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "block")]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks).tolist():
                own = batch.filter(pa.array(blocks == block))
                pairs, place = np.unique(own.column("pairs").flatten().to_numpy(), return_inverse=True)
                n = np.bincount(place, own.column("times").flatten().to_numpy(), len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(n)], ["block", "pair", "n"])

    in_block = stored(aligned.select("block", "pairs", "times").mapInArrow(sums, "block long, pair long, n long"), "block-pairs")
    counts = in_block.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair").bitwiseAND(F.lit(2**32 - 1)))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    judged = counts.join(most, "b").select("pair", F.col("n").alias("count"), (F.col("n") == F.col("most")).alias("best"))
    wanted = in_block.select("block", "pair").distinct().join(judged, "pair")

    def judge(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs, count, best = (known.column(c).to_numpy() for c in ("pair", "count", "best"))
        rows = rows.combine_chunks()
        lists = rows.column("pairs").combine_chunks()
        at = np.searchsorted(pairs, lists.flatten().to_numpy())
        times = rows.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        out = rows.select(kept)
        for name, value in (("n_best", best), ("count_sum", count)):
            total = np.concatenate([[0], np.cumsum(value[at] * times)]) if len(at) else np.zeros(1, np.int64)
            out = out.append_column(name, pa.array(total[bounds[1:]] - total[bounds[:-1]]))
        return out

    schema = aligned.select(kept).withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema
    return aligned.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(judge, schema)
