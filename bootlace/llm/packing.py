"""Packing documents into training sequences of several context sizes."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bootlace.llm.text import slices
from bootlace.llm.tokens import shared_definition, tokenizer

CONTEXTS = (256, 512, 1024, 2048)
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step long"
)


class Packer:
    """Packs the documents of one task; holds the tokens of open documents only.

    A document fills whole windows of the longest context by itself. What is left
    goes to the smallest context that holds it. Windows are packed from the
    longest remainder down; the largest shorter documents that fit fill the gap,
    and a cut through one more closes it, so a window ends full.
    """

    def __init__(self, contexts: tuple[int, ...], step_sequences: int, first_id: int):
        self.contexts = sorted(contexts)
        self.step_sequences = step_sequences
        self.next_sequence = self.next_step = first_id
        self.pool: list[tuple[int, int, int]] = []  # length, piece number, start
        self.documents: dict[int, tuple[int | None, np.ndarray]] = {}
        self.windows: dict[int, list[list[tuple[int, int, int]]]] = {c: [] for c in self.contexts}
        self.number = 0
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        top = self.contexts[-1]
        self.documents[self.number] = doc_id, ids
        whole = len(ids) // top * top
        self.windows[top] += [[(top, self.number, at)] for at in range(0, whole, top)]
        if whole < len(ids):
            insort(self.pool, (len(ids) - whole, self.number, whole))
        self.number += 1
        self.tokens += len(ids)

    def _fill(self, last: bool) -> None:
        left = sum(piece[0] for piece in self.pool)
        while self.pool:
            longest = self.pool[-1][0]
            size = next(c for c in self.contexts if c >= longest)
            if left < size:
                if not last:
                    return
                size = self.contexts[-1]
            window, gap = [], size
            while gap and self.pool:
                at = bisect_right(self.pool, (gap, self.number, 0))
                length, document, start = self.pool.pop(at - 1 if at else 0)
                if length > gap:
                    insort(self.pool, (length - gap, document, start + gap))
                    length = gap
                window.append((length, document, start))
                gap -= length
            left -= size - gap
            self.windows[size].append(window)

    def flush(self, last: bool = False) -> pa.RecordBatch:
        """Rows of all pieces in full windows, or in every window at the end of the input."""
        self._fill(last)
        rows: list[tuple] = []
        for context, windows in self.windows.items():
            windows.sort(key=lambda w: -sum(piece[0] ** 2 for piece in w))
            steps = -(-len(windows) // self.step_sequences)
            for i, window in enumerate(windows):
                turn, place = divmod(i, steps)
                step = self.next_step + (steps - 1 - place if turn % 2 else place)
                offset = 0
                for length, document, start in window:
                    doc_id, ids = self.documents[document]
                    rows.append((doc_id, start, length, crc32(ids[start : start + length]), len(ids), self.next_sequence, offset, context, step))
                    offset += length
                self.next_sequence += 1
            self.next_step += steps
            windows.clear()
        open_documents = {piece[1] for piece in self.pool}
        self.documents = {k: v for k, v in self.documents.items() if k in open_documents}
        self.tokens = 0
        kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
        names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    contexts: tuple[int, ...] = CONTEXTS,
    step_sequences: int = 16,
    flush_tokens: int = 4_000_000,
) -> DataFrame:
    """Pack every document into sequences; one row per piece of a document.

    Each document's ids, closed by ``end_id``, are cut into pieces. A piece holds
    ``length`` ids from ``start`` and lies at ``offset`` of its sequence. A
    sequence is as long as its ``context``; only the last of each Spark partition
    can be shorter and needs padding. ``step`` groups up to ``step_sequences``
    sequences of one context for one training step; attention cost (the sum of
    squared piece lengths) is dealt evenly over the steps packed together.

    Documents are packed where they are read, so no token is shuffled. Null and
    empty texts are documents of the end id alone. Repeated rows are packed as
    often as they occur. Other columns are ignored. No rows give no pieces.
    """
    definition = shared_definition(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(definition)
        packer = Packer(contexts, step_sequences, TaskContext.get().partitionId() << 40)
        for batch in slices(batches):
            ids, bounds = encoder.encode(batch.column("text"))
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                packer.add(doc_id, np.append(ids[start:end], np.uint32(end_id)))
            if packer.tokens >= flush_tokens:
                yield packer.flush()
        yield packer.flush(last=True)

    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)
