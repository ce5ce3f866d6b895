"""Numbers of unigram-tokenizer pieces in whole texts, without building the pieces."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bootlace.llm.text import slices, spans_hash, text_bytes

#: Stands for a space, and leads every text.
SPACE = "▁"
#: How far an unknown character scores below the lowest piece.
UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """Pieces of a unigram tokenizer with their scores."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a sentencepiece model file, without control and byte pieces.

    The file of a merging tokenizer holds ranks instead of probabilities. Its pieces are
    in order of frequency, so each gets the log-probability that Zipf's law
    gives its rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    own = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    rank = np.arange(1, len(own) + 1)
    return Vocabulary(tuple(map(model.id_to_piece, own)), tuple((-np.log(rank) - np.log((1 / rank).sum())).tolist()))


class PieceCounter:
    """Counts the pieces of the best segmentation, and remembers the count of each word.

    The best segmentation has the highest sum of scores. Where two ways to a
    position score the same, the longer last piece wins. A character without
    a piece of its own counts as many pieces as it has UTF-8 bytes. No piece
    reaches over the start of a word, so words are counted one by one.
    """

    def __init__(self, vocabulary: Vocabulary, max_words: int = 1_000_000):
        if any(SPACE in piece.lstrip(SPACE) for piece in vocabulary.pieces):
            raise ValueError("a piece spans several words")
        self._matches = ahocorasick.Automaton()
        for piece, score in zip(vocabulary.pieces, vocabulary.scores, strict=True):
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._unknown = min(vocabulary.scores) - UNKNOWN_PENALTY
        self._max_words = max_words
        self._counts: dict[int, int] = {}

    def ends(self, text: str) -> list[int]:
        """Pieces of the best segmentation up to each position of ``text``."""
        best, count = [0.0], [0]
        matches = self._matches.iter(text)
        end, (length, score) = next(matches, (-1, (0, 0.0)))
        for at, char in enumerate(text):
            top, pieces = -np.inf, 0
            while end == at:  # the longest match comes first
                total = best[at + 1 - length] + score
                if total > top:
                    top, pieces = total, count[at + 1 - length] + 1
                last = length
                end, (length, score) = next(matches, (-1, (0, 0.0)))
                if last == 1:
                    break
            else:
                if best[at] + self._unknown > top:
                    top, pieces = best[at] + self._unknown, count[at] + len(char.encode())
            best.append(top)
            count.append(pieces)
        return count

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of pieces of each text; null and empty texts have none."""
        if len(self._counts) > self._max_words:
            self._counts.clear()
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        # a word begins at the first of the spaces before it; a text begins with a space of its own
        space = data == 32
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[bounds] = True
        start = np.flatnonzero(cut)
        start, end = start[:-1], start[1:]
        leads = np.isin(start, bounds)
        keys, first, inverse = np.unique(spans_hash(data, start, end) ^ leads.astype(np.uint64), return_index=True, return_inverse=True)
        known = [self._counts.get(k, -1) for k in keys.tolist()]
        fresh = [i for i, n in enumerate(known) if n < 0]
        if fresh:
            raw = data.tobytes()
            units = [
                SPACE * lead + raw[a:b].decode().replace(" ", SPACE)
                for a, b, lead in zip(start[first[fresh]].tolist(), end[first[fresh]].tolist(), leads[first[fresh]].tolist(), strict=True)
            ]
            for i, unit in zip(fresh, units, strict=True):
                known[i] = self._counts[int(keys[i])] = self.ends(unit)[-1]
        total = np.concatenate([[0], np.cumsum(np.array(known, np.int64)[inverse])])
        return np.diff(total[np.searchsorted(np.append(start, len(data)), bounds)])


_ready: dict[Vocabulary, PieceCounter] = {}


def count_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the number of pieces, of every row.

    Null and empty texts have no pieces. Repeated rows are counted each. Other
    columns are ignored. The vocabulary goes to every task; its size does
    not depend on the texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value not in _ready:
            _ready.clear()
            _ready[shared.value] = PieceCounter(shared.value)
        counter = _ready[shared.value]
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counter.count(batch.column("text")))], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")
