"""Token ids of whole texts, each distinct word encoded once per process."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd

from clickflow.llm.textbytes import RangeHasher, blocks

#: Distinct words kept per process; the cache starts anew beyond them.
CACHED_WORDS = 1_000_000

#: Classes of bytes: visible ASCII, ASCII letters, marks that end a word, first
#: bytes of characters that are surely no white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.isin(np.arange(256), list(b",.;:!?|)"))
_SOLID = _VISIBLE | (np.arange(256) >= 0xC3)
_SOLID[0xE1:0xE4] = False

_encoders: dict[str, CachedEncoder] = {}


def encoder(path: str) -> CachedEncoder:
    """The process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = CachedEncoder(path)
    return _encoders[path]


def cuts(data: np.ndarray, offsets: np.ndarray, special: Sequence[bytes] = ()) -> np.ndarray:
    """Where a block of texts may be cut without changing its ids.

    That is at text starts, before the last space before a visible character,
    around a single line break between visible characters, and between a
    letter and the mark that follows it. A string of ``special`` is a piece of
    its own, and the white space before it is not cut.
    """
    found = np.zeros(len(data) + 1, bool)
    space, line, visible = data == 32, data == 10, _VISIBLE[data]
    found[:-2] = space[:-1] & _SOLID[data[1:]]
    found[1:-1] |= visible[:-1] & line[1:]
    found[2:-1] |= visible[:-2] & line[1:-1] & visible[2:]
    found[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    raw = data.tobytes() if special else b""
    for name in special:
        start = raw.find(name)
        while start >= 0:
            end = start + len(name)
            if np.searchsorted(offsets, start, "right") == np.searchsorted(offsets, end - 1, "right"):
                found[max(start - 1, 0) : end] = False
                found[[start, end]] = True
            start = raw.find(name, end)
    found[offsets] = True
    return np.flatnonzero(found[:-1])


class CachedEncoder:
    """A ``tokenizers`` file applied to batches of texts.

    Texts are cut where neither byte-level nor word-level BPE joins characters,
    so the ids of the pieces, put together, are the ids of the text. The string
    of a special token gives that token's id, as the library does by default.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of words
        self.slots = np.zeros(0, np.int64)  # and where their ids stand
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        slots = np.arange(len(found)) + len(self.starts) - 1
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.slots = np.insert(self.slots, at, slots[order])

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.known):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return self.slots[at], self.known[at] == hashes

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = cuts(data, offsets, self.special)
        ends = np.append(starts[1:], len(data))
        which, hashes = pd.factorize(RangeHasher(data)(starts, ends))
        if len(self.known) + len(hashes) > CACHED_WORDS:
            self._clear()
        slots, there = self._find(hashes)
        if not there.all():
            first = np.zeros(len(hashes), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            raw, at = data.tobytes(), first[~there]
            words = [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            self._learn(words, hashes[~there])
            slots, _ = self._find(hashes)
        slots = slots[which]
        sizes = self.starts[slots + 1] - self.starts[slots]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[slots] - stops[:-1], sizes) + np.arange(stops[-1])]
        return ids, np.diff(stops[np.searchsorted(starts, offsets)])

    def encode(self, data: np.ndarray, offsets: np.ndarray):
        """Yield (first text, end text, ids, ids per text) for blocks of the texts."""
        for i, j in blocks(offsets):
            at = offsets[i : j + 1]
            yield i, j, *self._block(data[at[0] : at[-1]], at - at[0])
