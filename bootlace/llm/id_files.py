"""Token-id files: ids packed into 64-bit words, in document order.

A word's top four bits select how many ids it holds and how many bits each has;
the ids fill the lower 60 bits from the lowest. Selector 0 is the escape: the
next word holds one id of more than 60 bits as it is. A file is a Parquet
file with one row per block of whole documents. Beside the words, a block has
its documents' ids, the ids before each document, and the number of ids before
every 1,024th word, from which any part can be decoded alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bootlace.llm.text import slices
from bootlace.llm.tokens import shared_definition, tokenizer

#: (ids in a word, bits of each) by selector; 0 is the escape.
LAYOUTS = ((1, 64), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
_COUNT = np.array([n for n, _ in LAYOUTS])
OFFSET_WORDS = 1024
BLOCK_SCHEMA = "file int, block int, n_ids long, doc_ids array<long>, doc_starts array<long>, word_offsets array<long>, words binary"


def pack_ids(ids: np.ndarray) -> np.ndarray:
    """Unsigned ids as 64-bit words; each word takes as many next ids as fit."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    selector = np.zeros(n, np.uint8)
    for s in range(len(LAYOUTS) - 1, 0, -1):
        count, bits = LAYOUTS[s]
        if count > n:
            continue
        fits, length = ids < np.uint64(1 << bits), 1
        while length < count:  # whether all ids of a window fit, for ever longer windows
            step = min(length, count - length)
            fits, length = fits[:-step] & fits[step:], length + step
        np.copyto(selector[: len(fits)], np.uint8(s), where=fits)
    steps = _COUNT[selector].tolist()
    at, starts = 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    start = np.array(starts, np.int64)
    chosen = selector[start]
    escaped = chosen == 0
    place = np.arange(len(start)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(start) + int(escaped.sum()), np.uint64)
    words[place[escaped] + 1] = ids[start[escaped]]
    for s in np.unique(chosen[~escaped]).tolist():
        count, bits = LAYOUTS[s]
        own = chosen == s
        word = np.full(int(own.sum()), s << 60, np.uint64)
        for i in range(count):
            word |= ids[start[own] + i] << np.uint64(i * bits)
        words[place[own]] = word
    return words


def _counts(words: np.ndarray) -> np.ndarray:
    """Ids in each word; an escape word has none, the word after it one."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    maybe = np.flatnonzero(selector == 0)
    after = -1
    for i in maybe.tolist():  # a raw word may look like an escape itself
        if i != after:
            raw[i + 1] = True
            after = i + 1
    counts = _COUNT[np.where(raw, 0, selector)]
    counts[maybe] = 0
    return np.where(raw, -1, counts)


def unpack_ids(words: np.ndarray) -> np.ndarray:
    """The ids of :func:`pack_ids`, in order."""
    counts = _counts(words)
    raw = counts < 0
    size = np.abs(counts)
    start = np.cumsum(size) - size
    ids = np.zeros(int(size.sum()), np.uint64)
    ids[start[raw]] = words[raw]
    selector = np.where(raw, 0, (words >> np.uint64(60)).astype(np.int64))
    for s in np.unique(selector[selector > 0]).tolist():
        count, bits = LAYOUTS[s]
        own = selector == s
        mask = np.uint64((1 << bits) - 1)
        for i in range(count):
            ids[start[own] + i] = (words[own] >> np.uint64(i * bits)) & mask
    return ids


def _block(file: int, block: int, doc_ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(parts)
    words = pack_ids(ids)
    before = np.cumsum(np.abs(_counts(words)))
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]])
    offsets = np.concatenate([[0], before[OFFSET_WORDS - 1 : -1 : OFFSET_WORDS]])
    row = [file], [block], [len(ids)], [doc_ids], [starts.tolist()], [offsets.tolist()], [words.astype("<u8").tobytes()]
    longs = pa.list_(pa.int64())
    kinds = pa.int32(), pa.int32(), pa.int64(), longs, longs, longs, pa.binary()
    names = [part.split()[0] for part in BLOCK_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds, strict=True)], names)


def write_ids(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0, block_ids: int = 1 << 18) -> None:
    """Encode every text and write the id files of the corpus to ``path``.

    Documents are put in ascending ``doc_id`` order, null first, over as many files
    as Spark has shuffle partitions; rows of equal ``doc_id`` stay together.
    ``end_id`` closes each document. Null and empty texts are the end id
    alone. Other columns are ignored. No rows give a folder without blocks.
    """
    definition = shared_definition(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(definition)
        file, block, doc_ids, parts, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in slices(batches):
            ids, bounds = encoder.encode(batch.column("text"))
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                doc_ids.append(doc_id)
                parts.append(np.append(ids[start:end], np.uint32(end_id)))
                size += end - start + 1
                if size >= block_ids:
                    yield _block(file, block, doc_ids, parts)
                    block, doc_ids, parts, size = block + 1, [], [], 0
        if parts:
            yield _block(file, block, doc_ids, parts)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


def read_documents(blocks: DataFrame) -> DataFrame:
    """Decode id files: one row per document, with the ids before it in the corpus.

    Each block is decoded where it is read. What precedes it is joined to its documents
    afterwards, so that only the columns that the caller selects are shuffled.
    """
    per_block = blocks.select("file", "block", "n_ids")
    order = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_block.select("file", "block", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):  # a file may come as one batch; only one block at a time is copied
                row = batch.slice(n, 1).to_pylist()[0]
                ids = unpack_ids(np.frombuffer(row["words"], "<u8")).astype("<u4")
                bounds = [*row["doc_starts"], len(ids)]
                spans = list(zip(bounds[:-1], bounds[1:], strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["file"]] * len(spans), pa.int32()),
                        pa.array([row["block"]] * len(spans), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(bounds[:-1], pa.int64()),
                        pa.array([b - a for a, b in spans], pa.int64()),
                        pa.array([crc32(ids[a:b]) for a, b in spans], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
                    ],
                    ["file", "block", "doc_id", "offset", "n_tokens", "ids_crc32", "ids"],
                )

    decoded = blocks.select("file", "block", "doc_ids", "doc_starts", "words").mapInArrow(
        run, "file int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long, ids binary"
    )
    start = (F.col("base") + F.col("offset")).alias("start")
    return decoded.join(bases, ["file", "block"]).select("doc_id", start, "n_tokens", "ids_crc32", "ids")
