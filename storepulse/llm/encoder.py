"""Token ids of many texts at once, by the tokenizers library.

Web text repeats its words, so each distinct word is encoded once and its ids
are kept.  Texts are cut only where the tokenizer itself always ends a piece:
before ASCII white space or plain punctuation that follows a letter.
"""

from __future__ import annotations

import functools
import json

import numpy as np
from tokenizers import Tokenizer

from storepulse.llm.textbytes import SpanHash, ragged

KEPT_WORDS = 750_000
_bytes = np.arange(256)
SPACE = np.isin(_bytes, [9, 10, 13, 32])
VISIBLE = (_bytes > 32) & (_bytes < 127)
ALPHANUMERIC = np.array([chr(b).isalnum() and b < 128 for b in _bytes])
STOP = np.isin(_bytes, [ord(c) for c in ",.;:!?"])
# a text can be cut between two bytes that share a bit
BEFORE = (VISIBLE + 2 * ALPHANUMERIC).astype(np.uint8)
BEHIND = (SPACE + 2 * STOP).astype(np.uint8)
BLANK = np.where(SPACE, 32, _bytes).astype(np.uint8)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens."""
    cut = np.zeros(len(data), bool)
    before = BEFORE[data]
    before[1:] |= data[:-1] == 0xC3  # U+00C0 to U+00FF, none is white space
    cut[1:] = before[:-1] & BEHIND[data[1:]]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


def ignores_case(vocabulary: str) -> bool:
    """Whether the tokenizer lower-cases texts and treats all white space as one blank."""
    steps = (json.loads(vocabulary).get("normalizer") or {}).get("normalizers", [])
    blanks = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    return blanks in steps and {"type": "Lowercase"} in steps


def folded(data: np.ndarray) -> np.ndarray:
    """Texts with blanks for white space and small letters for capitals behind it.

    Capitals before other than ASCII stay, since an accent may compose with them.
    """
    same = BLANK[data]
    middle = data[1:-1]
    capital = (middle >= 65) & (middle <= 90) & (same[:-2] == 32) & (data[2:] < 128)
    same[1:-1] |= capital.astype(np.uint8) << 5
    return same


class HashIndex:
    """Numbers distinct hashes from 0 in the order they are added."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)
        self._spread(1 << 16)

    def _spread(self, size: int) -> None:
        self.numbers = np.full(size, -1, np.int64)  # by place; a taken place sends a hash to the next one
        self._place(self.hashes, 0)

    def _place(self, hashes: np.ndarray, first: int) -> None:
        last = len(self.numbers) - 1
        number, place = np.arange(first, first + len(hashes)), (hashes & np.uint64(last)).astype(np.int64)
        while len(number):
            free = self.numbers[place] < 0
            self.numbers[place[free]] = number[free]
            left = self.numbers[place] != number
            number, place = number[left], place[left] + 1 & last

    def add(self, hashes: np.ndarray) -> None:
        """Number ``hashes``, which are distinct and not known yet."""
        first = len(self.hashes)
        self.hashes = np.append(self.hashes, hashes)
        if 2 * len(self.hashes) > len(self.numbers):
            self._spread(4 << len(self.hashes).bit_length())
        else:
            self._place(hashes, first)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for unknown ones."""
        last = len(self.numbers) - 1
        place = (hashes & np.uint64(last)).astype(np.int64)
        found = self.numbers[place]
        if not len(self.hashes):
            return found
        left = np.flatnonzero((found >= 0) & (self.hashes[found] != hashes))
        while len(left):
            place[left] = place[left] + 1 & last
            found[left] = self.numbers[place[left]]
            left = left[(found[left] >= 0) & (self.hashes[found[left]] != hashes[left])]
        return found


class Encoder:
    """Encodes text buffers with one tokenizer and remembers words' ids."""

    def __init__(self, vocabulary: str, mark: str = "<|endoftext|>"):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.folds = ignores_case(vocabulary)
        self.mark, self.mark_id = mark, self.tokenizer.token_to_id(mark)
        self._forget()

    def _forget(self) -> None:
        self.known = HashIndex()
        self.begins, self.sizes, self.ids = (np.zeros(0, np.int64), np.zeros(0, np.int64),
                                             np.zeros(0, np.uint32))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        odd = [k for k, word in enumerate(words) if self.mark in word]
        alone = {k: np.array(self.tokenizer.encode(words[k], add_special_tokens=False).ids, np.uint32)
                 for k in odd}
        joined = self.mark.join("" if k in alone else word for k, word in enumerate(words))
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids))
        begins = np.append(0, ends[:-1] + 1)
        sizes = ends - begins
        for k, own in alone.items():
            begins[k], sizes[k] = len(ids), len(own)
            ids = np.append(ids, own)
        self.known.add(hashes)
        self.begins = np.append(self.begins, begins + len(self.ids))
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, ids)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the offsets of each text's ids."""
        if len(self.begins) > KEPT_WORDS:
            self._forget()
        starts = word_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = SpanHash(folded(data) if self.folds else data)(starts, ends)
        slot = self.known.find(hashes)
        new = np.flatnonzero(slot < 0)
        if len(new):
            unknown, sample, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            slot[new] = len(self.begins) + which
            raw, begins, stops = data.tobytes(), starts[new[sample]].tolist(), ends[new[sample]].tolist()
            self._learn(unknown, [raw[begin:end].decode() for begin, end in zip(begins, stops)])
        sizes = self.sizes[slot]
        ids = self.ids[ragged(self.begins[slot], sizes)]
        return ids, np.append(0, np.cumsum(sizes))[np.searchsorted(starts, offsets)]


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per worker process; later tasks reuse the words it knows."""
    return Encoder(vocabulary)
