"""Packing of token ids into training sequences by multiway differencing.

Every full window of a document becomes a sequence of its own.  The remainders
are packed in groups: Karmarkar-Karp differencing merges the two partial
partitions with the largest imbalance, fullest windows of one against emptiest
of the other, until one partition with near-equal windows is left.  The little
that still overhangs a window is cut off and fills those with room.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.encoder import encoder
from storepulse.llm.textbytes import slices, text_bytes
from storepulse.llm.token_files import read_vocabulary

GROUP = 512
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def balanced_windows(sizes: list[int], n_windows: int) -> list[list[int]]:
    """Split items into ``n_windows`` lists of near-equal total size.

    A partial partition is kept as its windows' sums above its emptiest window,
    in descending order, beside the windows' items; empty windows are left out.
    """
    heap = [(-size, item, np.array([size]), [[item]]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    for turn in range(len(sizes), 2 * len(sizes) - 1):
        _, _, sums, windows = heapq.heappop(heap)
        _, _, other, items = heapq.heappop(heap)
        free = min(n_windows - len(sums), len(other))
        shared = len(other) - free
        if shared:  # smallest of the other's windows join the fullest of the emptiest ones
            sums[:-shared - 1:-1] += other[free:]
            for k in range(shared):
                windows[-1 - k] = windows[-1 - k] + items[free + k]
        sums = np.concatenate([sums, other[:free]])
        windows = windows + items[:free]
        order = np.argsort(-sums, kind="stable")
        sums, windows = sums[order], [windows[k] for k in order]
        if len(sums) == n_windows:
            sums = sums - sums[-1]
        heapq.heappush(heap, (-int(sums[0]), turn, sums, windows))
    return heap[0][3] if heap else []


def pack_sizes(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Lay items into windows of ``capacity``, as (item, begin, length) pieces.

    What overhangs a window is cut off and fills windows with room.  There are
    more windows whenever the items exceed the capacity of all, or would have to
    give up more than a twentieth to cuts.
    """
    n_windows = max(1, -(-sum(sizes) // capacity))
    while True:
        windows, cut = [], []
        for items in balanced_windows(sizes, n_windows):
            room, pieces = capacity, []
            for k in items:
                fits = min(sizes[k], room)
                if fits:
                    pieces.append((k, 0, fits))
                if fits < sizes[k]:
                    cut.append((k, fits, sizes[k] - fits))
                room -= fits
            windows.append(pieces)
        if 20 * sum(length for _, _, length in cut) <= sum(sizes):
            break
        n_windows += 1
    windows += [[] for _ in range(n_windows - len(windows))]
    for pieces in windows:
        room = capacity - sum(length for _, _, length in pieces)
        while room and cut:
            k, begin, length = cut.pop()
            fits = min(length, room)
            pieces.append((k, begin, fits))
            if fits < length:
                cut.append((k, begin + fits, length - fits))
            room -= fits
    return [pieces for pieces in windows if pieces]


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) laid into sequences of ``capacity`` ids.

    Each id of a document, ``end_id`` closing it, lies in exactly one piece;
    ``start`` counts the document's ids before the piece and ``offset`` the
    sequence's.  A null or empty text is one piece with the end id alone.  Each
    task packs the documents it reads, at most ``GROUP`` remainders at a time,
    so nothing is shuffled and other columns are never read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 40
        rests: list[tuple] = []
        names = [field.split()[0] for field in SCHEMA.split(", ")]

        def laid(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.binary())], names)

        def windows(group: list[tuple]) -> Iterator[tuple]:
            nonlocal sequence
            for window in pack_sizes([rest[2] for rest in group], capacity):
                offset = 0
                for k, begin, length in window:
                    doc_id, start, _, n, ids = group[k]
                    yield doc_id, start + begin, length, n, sequence, offset, ids[4 * begin:4 * (begin + length)]
                    offset += length
                sequence += 1

        for batch in batches:
            for begin, end in slices(batch.column(1)):
                ids, offsets = encode(*text_bytes(batch.column(1).slice(begin, end - begin)))
                rows = []
                for doc_id, a, b in zip(batch.column(0)[begin:end].to_pylist(), offsets, offsets[1:]):
                    own = np.append(ids[a:b], np.uint32(end_id))
                    n = len(own)
                    for start in range(0, n - capacity + 1, capacity):
                        rows.append((doc_id, start, capacity, n, sequence, 0,
                                     own[start:start + capacity].tobytes()))
                        sequence += 1
                    if rest := n % capacity:
                        rests.append((doc_id, n - rest, rest, n, own[n - rest:].tobytes()))
                while len(rests) >= 2 * GROUP:
                    rows += windows(rests[:GROUP])
                    rests = rests[GROUP:]
                if rows:
                    yield laid(rows)
        if rests:
            yield laid(list(windows(rests)))

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every document under ``root`` into sequences of 1024 ids.

    One row per piece with the CRC-32 of its ids in place of the ids.
    ``tokenizers`` is the folder of tokenizer files, by default the one that
    TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                            read_vocabulary(f"{tokenizers}/byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
