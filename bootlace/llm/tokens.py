"""Token ids of whole texts through a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from bootlace.llm.text import spans_hash, text_bytes

_BYTE = np.arange(256)
_PRINTED = (_BYTE > 32) & (_BYTE < 127)
#: First bytes of characters that are never white space.
_SOLID_LEAD = _PRINTED | (_BYTE >= 0xC3) & ~np.isin(_BYTE, [0xE1, 0xE2, 0xE3])

#: Most words that are encoded as one text.
JOINED = 64

_ready: dict[str, UnitTokenizer] = {}


def _units(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their ids: before the one space
    that leads a word, and on both sides of a single line feed."""
    cut = np.zeros(len(data) + 1, bool)
    solid = _SOLID_LEAD[data]
    cut[:-2] |= (data[:-1] == 32) & solid[1:]
    ended = _PRINTED[data]
    ended[1:] |= (data[1:] >= 0x80) & (data[:-1] == 0xC3)
    line = np.flatnonzero((data[1:-1] == 10) & ended[:-2] & solid[2:]) + 1
    cut[line] = cut[line + 1] = True
    cut[bounds] = True
    return np.flatnonzero(cut)


def _byte_lengths(definition: str) -> np.ndarray | None:
    """Bytes of each id's token, or None unless the tokens of a text spell out its bytes."""
    about = json.loads(definition)
    model, before = about["model"], about.get("pre_tokenizer") or {}
    spelt = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and not about.get("normalizer")
    if not spelt or model.get("end_of_word_suffix") or not all(t["special"] for t in about.get("added_tokens", [])):
        return None
    length = np.zeros(max([*model["vocab"].values(), *(t["id"] for t in about.get("added_tokens", []))]) + 1, np.int64)
    length[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    return length


class UnitTokenizer:
    """Encodes texts word by word and remembers the ids of each word by its
    64-bit hash.

    It gives the ids that the tokenizer gives for the whole text, provided that
    the tokenizer never joins characters across the start of a word, which holds
    for byte-level and word-end BPE. Most words of a corpus repeat, so most are
    looked up. Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, definition: str, max_units: int = 800_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._length = _byte_lengths(definition)
        self._max_units = max_units
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)  # in ascending order, each with its number
        self._number = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def _encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each span of the bytes, one after the other, and how many each has.

        A word led by a space has the same ids behind any other, so many are encoded as one text
        where the tokens' lengths show which are whose.
        """
        n, raw = len(start), data.tobytes()
        words = [raw[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        opens = np.ones(n, bool)
        if self._length is not None:
            led = (data[start] == 32) & (end - start > 1) & _SOLID_LEAD[data[np.minimum(start + 1, len(data) - 1)]]
            opens = ~led | (np.arange(n) % JOINED == 0)
        for at in (np.flatnonzero(opens), np.arange(n)):
            texts = [b"".join(words[a:b]).decode() for a, b in zip(at.tolist(), [*at[1:].tolist(), n], strict=True)]
            found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))
            if len(at) == n:
                break
            spelt, ends = np.cumsum(self._length[ids]), np.cumsum(end - start)
            last = np.searchsorted(spelt, ends)
            if spelt[-1] == ends[-1] and (spelt[last] == ends).all():
                return ids, np.diff(last, prepend=-1)
        return ids, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids begin and the last end. Null is empty."""
        if len(self._number) > self._max_units:
            self._forget()
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), bounds
        cuts = _units(data, bounds)
        start, end = cuts[:-1], cuts[1:]
        keys, first, inverse = np.unique(spans_hash(data, start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self._keys, keys)
        number = np.full(len(keys), -1)
        inside = np.flatnonzero(place < len(self._keys))
        known = inside[self._keys[place[inside]] == keys[inside]]
        number[known] = self._number[place[known]]
        unknown = np.flatnonzero(number < 0)
        if len(unknown):
            ids, sizes = self._encode_words(data, start[first[unknown]], end[first[unknown]])
            number[unknown] = np.arange(len(unknown)) + len(self._number)
            self._keys = np.insert(self._keys, place[unknown], keys[unknown])
            self._number = np.insert(self._number, place[unknown], number[unknown])
            self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, ids])
        number = number[inverse]
        size = self._bounds[number + 1] - self._bounds[number]
        after = np.concatenate([[0], np.cumsum(size)])
        take = np.arange(after[-1]) + np.repeat(self._bounds[number] - after[:-1], size)
        return self._ids[take], after[np.searchsorted(cuts, bounds)]


def shared_definition(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's content for every task. Such files have a fixed size of a few MB."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def tokenizer(definition: Broadcast) -> UnitTokenizer:
    """The tokenizer of this worker process, which keeps it for later tasks."""
    key = definition.value
    if key not in _ready:
        _ready.clear()
        _ready[key] = UnitTokenizer(key)
    return _ready[key]
