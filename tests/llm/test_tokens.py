"""Packing and id files, compared with the tokenizers library itself."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bootlace.llm.id_files import pack_ids, read_documents, unpack_ids, write_ids
from bootlace.llm.packing import pack
from bootlace.llm.tokens import UnitTokenizer

ODD_TEXTS = [
    None,
    "",
    " ",
    "a  b\t c \n\n d\n e\nf 's it's  ",
    "é é ́x Ünï　wide  em",
    "<|endoftext|> and <|startoftext|>",
    "日本語 テスト\nनमस्ते  🎉🎉🎉",
    "word " * 9000,
    "x" * 5000,
    "A1b2 3.14 — “quoted”…\r\nend ",
]


def folder_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, text, end_id):
    tokenizer = Tokenizer.from_file(folder_file(name))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 - 5, t, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, start int").repartition(3)


def test_packed_pieces_hold_every_id_once(docs):
    rows = pack(docs, folder_file("word_bpe_49k.json"), flush_tokens=3000).collect()
    texts = dict(docs.select("doc_id", "text").collect())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for doc_id, own in pieces.items():
        ids = library_ids("word_bpe_49k.json", texts[doc_id], 1)
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    short = 0
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= own[0].context <= 2048
        short += at < own[0].context
    assert short <= 3  # the last sequence of each partition


def test_id_files_give_back_every_document(spark, docs, scratch):
    write_ids(docs, folder_file("byte_bpe_50k.json"), f"{scratch}/ids", block_ids=4000)
    rows = sorted(read_documents(spark.read.parquet(f"{scratch}/ids")).collect(), key=lambda r: r.doc_id)
    texts = dict(docs.select("doc_id", "text").collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    before = 0
    for r in rows:
        ids = library_ids("byte_bpe_50k.json", texts[r.doc_id], 0)
        assert (r.start, r.n_tokens, r.ids_crc32) == (before, len(ids), crc32(ids.tobytes()))
        assert bytes(r.ids) == ids.tobytes()
        before += len(ids)


def test_reading_positions_shuffles_no_ids(spark, docs, scratch):
    write_ids(docs.withColumn("doc_id", F.expr("nullif(doc_id, 1) div 7")), folder_file("byte_bpe_50k.json"), f"{scratch}/some", block_ids=4000)
    found = read_documents(spark.read.parquet(f"{scratch}/some")).select("doc_id", "start", "n_tokens")
    node = found._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().apply(0)
    sides = [node.children().apply(n).output() for n in range(2)]
    moved = {side.apply(n).name() for side in sides for n in range(side.size())}
    assert moved == {"file", "block", "doc_id", "offset", "n_tokens", "base"}
    rows = sorted(found.collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in rows]
    assert keys == [None, 0, 0, 0, 1, 1, 1, 2, 2, 3]  # null first, repeated ids each
    ends = np.cumsum([r.n_tokens for r in rows])
    assert [r.start for r in rows] == [0, *ends[:-1]]


def test_empty_table(spark, docs, scratch):
    assert pack(docs.limit(0), folder_file("word_bpe_49k.json")).count() == 0
    write_ids(docs.limit(0), folder_file("byte_bpe_50k.json"), f"{scratch}/none")
    assert read_documents(spark.read.schema("file int, block int, n_ids long, doc_ids array<long>, doc_starts array<long>, words binary").parquet(f"{scratch}/none")).count() == 0


@pytest.mark.parametrize("top", [1, 2, 50_000, 2**60, 2**64 - 1])
def test_word_coding_round_trip(top):
    rng = np.random.default_rng(top % 97)
    ids = (rng.random(5000) ** 6 * float(top)).astype(np.uint64)
    ids[::701] = top
    words = pack_ids(ids)
    assert unpack_ids(words).tolist() == ids.tolist()
    assert len(unpack_ids(pack_ids(ids[:0]))) == 0


def test_new_words_are_encoded_as_few_texts():
    """Each text given to the tokenizer costs more than a short word in it."""
    with open(folder_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = UnitTokenizer(file.read())
    library, given = encoder._tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder._tokenizer = Counting()
    texts = [*ODD_TEXTS, " ".join(f"w{i}é" for i in range(3000))]
    ids, bounds = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, bounds[:-1], bounds[1:], strict=True):
        np.testing.assert_array_equal(ids[start:end], library_ids("byte_bpe_50k.json", text, 0)[:-1])
    assert len(given) < 200
