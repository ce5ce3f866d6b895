import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from bootlace.llm.counts import PieceCounter, Vocabulary, count_pieces, read_vocabulary

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "",
    " ",
    "  two  spaces   and a tail ",
    "lines\n\nand\ttabs\n",
    "ÀÉÎ über straße naïve",
    "日本語のテスト 🎉🎉 done",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    None,
    "x" * 3000 + " " + "word " * 3000,
]


def library_counts(vocabulary: Vocabulary, texts):
    low = min(vocabulary.scores)
    own = set(vocabulary.pieces)
    pieces = [("<unk>", low)] + list(zip(vocabulary.pieces, vocabulary.scores, strict=True))
    pieces += [(f"<0x{b:02X}>", low) for b in range(256) if f"<0x{b:02X}>" not in own]
    tokenizer = Tokenizer(Unigram(pieces, 0, True))
    return [len(tokenizer.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for t in texts]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_counts_equal_the_tokenizer(vocabulary):
    # equal to encoding with the tokenizers library
    assert PieceCounter(vocabulary).count(pa.array(TEXTS)).tolist() == library_counts(vocabulary, TEXTS)


def test_ties_go_to_the_longer_last_piece():
    pieces = ("▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "ba")
    vocabulary = Vocabulary(pieces, tuple(-float(len(p.strip("▁"))) - 1 for p in pieces))
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("abc  é"), 12)) for _ in range(300)]
    assert PieceCounter(vocabulary).count(pa.array(texts)).tolist() == library_counts(vocabulary, texts)
    equal = Vocabulary(pieces, tuple(-float(len(p)) for p in pieces))  # every segmentation scores the same
    assert PieceCounter(equal).count(pa.array(texts)).tolist() == library_counts(equal, texts)


def test_forgetting_words_changes_nothing(vocabulary):
    counter = PieceCounter(vocabulary, max_words=3)
    assert [counter.count(pa.array([t], pa.string()))[0] for t in TEXTS] == PieceCounter(vocabulary).count(pa.array(TEXTS)).tolist()


def test_pieces_over_several_words_are_refused():
    with pytest.raises(ValueError, match="several words"):
        PieceCounter(Vocabulary(("a▁b",), (-1.0,)))


def test_odd_rows(spark, vocabulary):
    rows = [(1, "a word", "x"), (1, "a word", "x"), (None, "a word", None), (2, None, "y"), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, count_pieces(docs, vocabulary).collect()), key=str)
    assert got == [(1, 2), (1, 2), (2, 0), (3, 0), (None, 2)]
    assert count_pieces(docs.limit(0), vocabulary).count() == 0


def test_table(spark, small_dir, vocabulary):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    got = dict(count_pieces(docs, vocabulary).collect())
    assert list(got.values()) == library_counts(vocabulary, [texts[i] for i in got])
