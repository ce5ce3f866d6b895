import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from bootlace.llm import alignment
from bootlace.llm.queries import aligned_tokens, tokenizer_file
from bootlace.llm.text import SLICE_BYTES

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def whole_text_links(texts):
    """Groups and links of each text from both tokenizers' tokens of the whole text, byte by byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(tokenizer_file(FILES[0]))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    out = []
    for text in texts:
        if not text or "▁" in text:
            out.append(("", []))
            continue
        a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
        a_of = [i for i, t in enumerate(a) for _ in a_model.id_to_token(t)]
        b_of = [i for i, t in enumerate(b) for _ in range(1 if b_model.is_byte(t) else len(b_model.id_to_piece(t).replace("▁", " ").encode()))]
        assert len(a_of) == len(b_of)
        links = sorted(set(zip(a_of, b_of, strict=True)))
        groups, start = [], 0
        for at in range(1, len(a_of) + 1):
            if at == len(a_of) or a_of[at] != a_of[at - 1] and b_of[at] != b_of[at - 1]:
                sides = (",".join(str(t[i]) for i in sorted(set(of[start:at]))) for t, of in ((a, a_of), (b, b_of)))
                groups.append("|".join(sides))
                start = at
        out.append((";".join(groups), [(a[i], b[j]) for i, j in links]))
    return out


ODD_TEXTS = [
    "Plain words, twice: plain words.",
    "",
    None,
    " ",
    "  two  spaces \n\n and\tlines \r\n;\r end \r",
    "no-break space and 　 wide, \x1cseparator\x1f",
    "<|endoftext|> <s> [INST] are plain text here",
    "日本語 🙂 é é ﬁ",
    "a letter ▁ that the piece model takes for a space",
    "word" * 3000,
    "Plain words, twice: plain words.",
]


def test_equal_to_whole_texts(spark):
    rows = [(i % 9 if i else None, text, "extra") for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string")
    files = map(tokenizer_file, FILES)
    aligned = alignment.align_tokens(docs.coalesce(1), *files, block_pairs=20)
    got = alignment.count_links(aligned).collect()
    want = whole_text_links(ODD_TEXTS)
    counts = Counter(pair for _, links in want for pair in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = sorted(
        (i % 9 if i else -1, groups, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
        for i, (groups, links) in enumerate(want)
    )
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.groups or "", r.n_links, r.n_best, r.count_sum) for r in got) == expected
    assert all((r.groups is None) == (r.n_a == 0) for r in got)


def test_words_are_cut_as_in_whole_texts(spark, small_dir):
    """Texts of the corpus, some over several slices."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert SLICE_BYTES < docs.selectExpr("sum(length(text))").first()[0] * 10
    got = {r.doc_id: r for r in aligned_tokens(spark, small_dir).collect()}
    rows = docs.select("doc_id", "text").collect()
    assert len(got) == len(rows)
    for row, (groups, links) in zip(rows, whole_text_links([r.text for r in rows]), strict=True):
        assert got[row.doc_id].n_links == len(links)
        assert got[row.doc_id].groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def aligner(max_words):
    with open(tokenizer_file(FILES[0]), encoding="utf-8") as definition, open(tokenizer_file(FILES[1]), "rb") as model:
        return alignment.WordAligner(definition.read(), model.read(), max_words)


class Counted:
    """A tokenizer that notes how many texts it is given."""

    def __init__(self, inner):
        self.inner, self.texts = inner, []

    def encode_batch_fast(self, texts, **options):
        self.texts += texts
        return self.inner.encode_batch_fast(texts, **options)


def test_new_words_are_encoded_together():
    words = aligner(1000)
    words._a = Counted(words._a)
    texts = [" ".join(f"word{i}x" for i in range(640)), "▁", "some ▁ more", "ends in space  ", "\n\nlines\tand tabs"]
    found = words.words(texts)
    assert len(words._a.texts) < 200
    for text, numbers, (groups, links) in zip(texts, found, whole_text_links(texts), strict=True):
        counts, _, times = words.summary(numbers)
        assert bool(counts[4]) == ("▁" in text)
        assert counts[4] or (";".join(words.groups[i] for i in numbers), times.sum(), counts[3]) == (groups, len(links), len(links))


def test_words_of_several_batches_stay_known():
    words = aligner(6)
    words._a = Counted(words._a)
    for text in ("the cat and", "the dog and", "a b c d", "the owl and", "the cat ▁ and"):
        numbers = words.words([text])[0]
        if "▁" not in text:
            assert ";".join(words.groups[i] for i in numbers) == whole_text_links([text])[0][0]
            assert words.summary(numbers)[0][3] == len(whole_text_links([text])[0][1])
    encoded = "".join(words._a.texts)
    assert encoded.count(" the") == encoded.count(" and") == 1
    assert encoded.count(" cat") > 1  # forgotten since, as one batch alone had it


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.count_links(alignment.align_tokens(docs, *map(tokenizer_file, FILES))).collect() == []


def test_shared_ends_and_overlaps():
    assert alignment.shared_ends(np.array([2, 5, 9]), np.array([5, 7, 9])) == ([2, 3], [1, 3])
    a, b, ends = alignment.overlaps(np.array([2, 5, 9, 12]), np.array([5, 7, 12]))
    assert list(zip(a, b, ends, strict=True)) == [(0, 0, 2), (1, 0, 5), (2, 1, 7), (2, 2, 9), (3, 2, 12)]


def test_pieces_over_word_starts_are_refused(monkeypatch):
    import sentencepiece

    class Crossing:
        def __init__(self, model_proto):
            pass

        def get_piece_size(self):
            return 1

        def id_to_piece(self, i):
            return "of▁the"

    monkeypatch.setattr(sentencepiece, "SentencePieceProcessor", Crossing)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]), encoding="utf-8") as file, pytest.raises(ValueError, match="cross"):
        alignment.WordAligner(file.read(), b"")
