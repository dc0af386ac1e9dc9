"""Simple-8b coding of token ids, vectorised over blocks.

A 64-bit word holds a selector in its upper 4 bits and, in the other 60, as
many equally wide ids as the selector says.  Wide ids escape to selectors with
one or two ids per word.  Every block of ids starts a new word, and the word
offset of each block is kept, so all blocks decode side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 240
# ids per word and bits per id of the 16 selectors; 0 and 1 hold runs of zeros
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


_WIDTH = np.array([k.bit_length() for k in range(1 << 16)], np.uint8)


def _selectors(blocks: np.ndarray) -> np.ndarray:
    """For each id of the blocks, the selector that packs the most ids from there
    on.  The right half of ``blocks`` is empty."""
    left = blocks[:, :BLOCK]
    widest = np.zeros(blocks.shape, np.uint8)  # bits of the widest of the next ids
    widest[:, :BLOCK] = _WIDTH[np.minimum(left, 0xFFFF)]
    if left.max(initial=0) > 0xFFFF:
        large = np.nonzero(left >> 16)
        widest[large] = 16 + _WIDTH[left[large] >> 16]
    chosen = np.full(left.shape, 15, np.uint8)
    for k in range(14, -1, -1):
        more = COUNTS[k] - COUNTS[k + 1]
        widest = np.maximum(widest[:, :-more], widest[:, more:])
        chosen -= widest[:, :BLOCK] <= WIDTHS[k]  # ids that fit selector k fit all after it
    return chosen


def encode(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the ids of many texts, text ``i`` being ids[offsets[i]:offsets[i + 1]].

    Returns all words, the word offset at which each block begins, and the
    block at which each text begins (with one closing entry in both).
    """
    sizes = np.diff(offsets)
    first = np.append(0, np.cumsum(-(-sizes // BLOCK)))
    n = int(first[-1])
    blocks = np.zeros((n, 2 * BLOCK), np.uint32)  # packing may read past a block's end
    filled = block_sizes(sizes)
    blocks[:, :BLOCK][np.arange(BLOCK) < filled[:, None]] = ids
    chosen = _selectors(blocks)
    at, active, steps = np.zeros(n, np.int64), np.arange(n), [(np.zeros(0, np.int64),) * 3]
    while len(active):
        selector = chosen[active, at[active]].astype(np.int64)
        steps.append((active, at[active], selector))
        at[active] += COUNTS[selector]
        active = active[at[active] < filled[active]]
    step = np.repeat(np.arange(-1, len(steps) - 1), [len(part[0]) for part in steps])
    block, start, selector = (np.concatenate(part) for part in zip(*steps))
    packed = selector.astype(np.uint64) << np.uint64(60)
    flat, source = blocks.ravel(), block * (2 * BLOCK) + start
    for k in np.unique(selector):
        if WIDTHS[k]:
            of = np.flatnonzero(selector == k)
            word, begin = packed[of], source[of]
            for j in range(COUNTS[k]):
                word |= flat[begin + j].astype(np.uint64) << np.uint64(j * WIDTHS[k])
            packed[of] = word
    block_starts = np.append(0, np.cumsum(np.bincount(block, minlength=n)))
    words = np.empty_like(packed)
    words[block_starts[block] + step] = packed
    return words, block_starts, first


def decode(words: np.ndarray, block_starts: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """All ids of blocks that begin at ``block_starts`` and hold ``filled`` ids each."""
    ids = np.zeros((len(filled), 2 * BLOCK), np.uint32)
    selector = (words >> np.uint64(60)).astype(np.int64)
    block = np.searchsorted(block_starts, np.arange(len(words)), "right") - 1
    before = np.append(0, np.cumsum(COUNTS[selector]))
    place = before[:-1] - before[block_starts[block]] + block * (2 * BLOCK)
    flat = ids.ravel()
    for k in np.unique(selector):
        if WIDTHS[k]:
            of = np.flatnonzero(selector == k)
            low = np.uint64((1 << int(WIDTHS[k])) - 1)
            word, begin = words[of], place[of]
            for j in range(COUNTS[k]):
                flat[begin + j] = word >> np.uint64(j * WIDTHS[k]) & low
    return ids[np.arange(2 * BLOCK) < filled[:, None]]


def block_sizes(sizes: np.ndarray) -> np.ndarray:
    """How many ids each block holds, for texts of these sizes one after another."""
    blocks = -(-sizes // BLOCK)
    filled = np.full(int(blocks.sum()), BLOCK)
    used = sizes > 0
    filled[np.cumsum(blocks)[used] - 1] = (sizes[used] - 1) % BLOCK + 1
    return filled
