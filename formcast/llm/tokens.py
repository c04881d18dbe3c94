"""Encoding texts with a given tokenizer file, word by word where that is exact.

Encoding a running text costs microseconds a token, while most words repeat. For
tokenizers that drop white space and case and part letters from punctuation
before they merge anything, a text's ids are the ids of its words in a row. Each
worker then encodes a word once, remembers its ids under the word's hash, and
puts texts together by array lookups. Other tokenizers encode whole texts, as do
texts that may hold a special token.
"""

from __future__ import annotations

import os

import numpy as np

from formcast.llm.scan import NOT_SPACE, Chunk, Words

_REMEMBERED = 3_000_000
_encoders: dict[int, Encoder] = {}

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[33:127] = True
_MARK[48:58] = _MARK[65:91] = _MARK[97:123] = False
_MARK[39] = False  # an apostrophe can belong to the letters after it


def vocabulary(tokenizer: str | None) -> str:
    """Contents of a tokenizer file: ``tokenizer`` is its path, or a name within
    the folder that TOKENIZER_DIR names. Read once where the job is planned, so
    executors need no copy of the file."""
    path = tokenizer or "word_bpe_49k.json"
    if not os.path.isabs(path):
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    with open(path, encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Token ids of texts as unsigned 32-bit arrays."""

    def __init__(self, contents: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(contents)
        parts = self._ids(["one", ",%.", "2", "word"])
        together, nothing = self._ids([" ONE,%.\t2 \n Word\x0b", "  "])
        self.by_word = together == sum(parts, []) and not nothing
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self._words = np.zeros(0, np.uint64)  # hashes in order; their ids are _pool[_first:_first + _count]
        self._first, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool, self._used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Remember new words; ``hashes`` are in order."""
        ids = [i for at in range(0, len(words), 20_000) for i in self._ids([w.decode() for w in words[at:at + 20_000]])]
        count = np.array([len(i) for i in ids], dtype=np.int64)
        flat = np.fromiter((x for i in ids for x in i), np.uint32, int(count.sum()))
        while self._used + len(flat) > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros_like(self._pool)])
        self._pool[self._used:self._used + len(flat)] = flat
        place = np.searchsorted(self._words, hashes)
        self._words = np.insert(self._words, place, hashes)
        self._first = np.insert(self._first, place, self._used + np.cumsum(count) - count)
        self._count = np.insert(self._count, place, count)
        self._used += len(flat)

    def encode(self, chunk: Chunk) -> list[np.ndarray]:
        """The ids of every document of a chunk."""
        data, at = chunk.data, chunk.offsets
        special = np.flatnonzero((data[:-1] == 60) & (data[1:] == 124))  # "<|"
        whole = np.unique(np.searchsorted(at, special, side="right") - 1) if self.by_word else np.arange(len(chunk))
        texts = self._ids([data[at[d]:at[d + 1]].tobytes().decode() for d in whole])
        apart = dict(zip(whole.tolist(), (np.array(i, np.uint32) for i in texts), strict=True))
        if len(apart) == len(chunk):
            return [apart[d] for d in range(len(chunk))]
        cuts = np.zeros(len(data), dtype=bool)
        cuts[1:] = _LETTER[data[:-1]] & _MARK[data[1:]]
        words = Words(chunk, NOT_SPACE, cuts)
        own, first, turn = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self._words) > _REMEMBERED:
            self._forget()
        new = self._unknown(own)
        if new.any():
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            self._learn(own[new], [data[a:b].tobytes().lower() for a, b in spans])
        found = np.searchsorted(self._words, own)[turn]
        count = self._count[found]
        ends = np.cumsum(count)
        ids = self._pool[np.repeat(self._first[found] - ends + count, count) + np.arange(int(count.sum()))]
        bounds = np.concatenate(([0], ends))[words.bounds]
        return [apart[d] if d in apart else ids[bounds[d]:bounds[d + 1]] for d in range(len(chunk))]

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._words):
            return np.ones(len(hashes), dtype=bool)
        place = np.minimum(np.searchsorted(self._words, hashes), len(self._words) - 1)
        return self._words[place] != hashes


def encoder(contents: str) -> Encoder:
    """The worker's encoder for these contents, kept between tasks."""
    key = hash(contents)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(contents)
    return _encoders[key]
