"""Deep-shallow sorting of suffixes.

Multikey quicksort orders the suffixes to a shallow depth, eight bytes at a
time.  Suffixes that are still equal then share long prefixes; each such group
is ordered by a blind trie, which looks only at the bytes where it branches and
compares one whole suffix per insertion.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 5  # depth of the quicksort, in words of eight bytes


def _trie_order(suffixes: list[bytes]) -> list[int]:
    """Positions of ``suffixes``, all equally long, in ascending order.

    A leaf is a list of equal suffixes' positions, an inner node a pair of the
    depth it branches at and its children by the byte there.
    """
    width = len(suffixes[0])
    numbers = [int.from_bytes(s) for s in suffixes]
    root: list | tuple = [0]
    for k in range(1, len(suffixes)):
        own, node = suffixes[k], root
        while isinstance(node, tuple):  # blind descent to any leaf
            node = node[1].get(own[node[0]]) or next(iter(node[1].values()))
        differing = (numbers[k] ^ numbers[node[0]]).bit_length()
        if not differing:
            node.append(k)
            continue
        depth, other = width - (differing + 7) // 8, suffixes[node[0]]
        above, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][own[node[0]]]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][own[depth]] = [k]
            continue
        branch = (depth, {other[depth]: node, own[depth]: [k]})
        if above is None:
            root = branch
        else:
            above[1][own[above[0]]] = branch
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def sort_suffixes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes in ``rows`` (bytes, a multiple of eight wide) and how
    many bytes each shares with the one before it in that order."""
    n, width = rows.shape
    words = rows.view(">u8").astype(np.uint64)
    order, group = np.arange(n), np.zeros(n, np.int64)
    open_ = np.arange(n)  # places in ``order`` whose group has more than one suffix
    for k in range(min(SHALLOW_WORDS, words.shape[1])):
        if not len(open_):
            break
        key = words[order[open_], k]
        inner = np.lexsort((key, group[open_]))
        order[open_], key = order[open_][inner], key[inner]
        new = np.ones(len(open_), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[open_][1:] != group[open_][:-1])
        group[open_] = open_[np.flatnonzero(new)][np.cumsum(new) - 1]
        single = new & np.append(new[1:], True)
        open_ = open_[~single]
    if len(open_) and width > 8 * SHALLOW_WORDS:
        heads = np.flatnonzero(np.append(True, group[open_][1:] != group[open_][:-1]))
        for a, b in zip(heads, np.append(heads[1:], len(open_))):
            members = order[open_[a:b]]
            deep = rows[members, 8 * SHALLOW_WORDS:]
            order[open_[a:b]] = members[_trie_order([row.tobytes() for row in deep])]
    shared = np.zeros(n, np.int64)
    for begin in range(1, n, 1 << 16):
        part = order[begin - 1:begin + (1 << 16)]
        differs = rows[part[1:]] != rows[part[:-1]]
        shared[begin:begin + (1 << 16)] = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    return order, shared
