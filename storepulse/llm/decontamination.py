"""Benchmark decontamination with suffix arrays over the training text.

Each task builds suffix arrays over a few megabytes of training words at a
time and finds every benchmark window in them by binary search, whatever its
length.  The result holds the verbatim passages of each document and the
benchmark items they come from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.textbytes import SpanHash, ragged, runs, slices, text_bytes

WINDOW = 13
BLOCK_BYTES = 1 << 20  # benchmark text that one pass over the documents looks for
_bytes = np.arange(256, dtype=np.uint8)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

MATCHES = "doc_id long, n_words long, passages array<struct<start:long,length:long>>, items array<string>"
COVERED = """aggregate(array_sort(passages), struct(0L AS hit, 0L AS upto), (a, p) -> struct(
    a.hit + greatest(0L, p.start + p.length - greatest(a.upto, p.start)) AS hit,
    greatest(a.upto, p.start + p.length) AS upto), a -> a.hit)"""


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and each text's offset in them."""
    data, offsets = text_bytes(column)
    starts, ends = runs(IN_WORD[data], offsets)
    return SpanHash(LOWER[data])(starts, ends), np.searchsorted(starts, offsets)


class Windows:
    """The distinct windows of some benchmark items, as rows of word numbers."""

    def __init__(self, item_ids: list[str], texts: list[str | None]):
        hashes, offsets = words(pa.array(texts, pa.string()))
        self.vocabulary = np.unique(hashes)
        numbers = np.append(np.searchsorted(self.vocabulary, hashes) + 1, np.zeros(WINDOW, np.int64))
        sizes = np.diff(offsets)
        counts = np.where(sizes > 0, np.maximum(sizes - WINDOW + 1, 1), 0)
        item = np.repeat(np.arange(len(sizes)), counts)
        length = np.minimum(sizes, WINDOW)[item]
        table = numbers[ragged(offsets[:-1], counts)[:, None] + np.arange(WINDOW)]
        table[np.arange(WINDOW) >= length[:, None]] = 0
        self.table, which = np.unique(table, axis=0, return_inverse=True)
        self.length = (self.table > 0).sum(axis=1)
        order = np.argsort(which.ravel(), kind="stable")  # the items of each distinct window
        self.items, self.item_ids = item[order], np.array(item_ids, object)
        self.item_starts = np.searchsorted(which.ravel()[order], np.arange(len(self.table) + 1))


def suffix_array(numbers: np.ndarray, depth: int) -> np.ndarray:
    """Places with a number above 0, sorted by the ``depth`` numbers from there on."""
    rank, reach = numbers.astype(np.int64), 1
    while reach < depth:
        follower = np.append(rank[reach:], np.zeros(reach, np.int64))
        at = np.flatnonzero(rank)
        _, own = np.unique(rank[at] * (int(rank.max(initial=0)) + 1) + follower[at], return_inverse=True)
        rank = np.zeros_like(rank)
        rank[at] = own + 1
        reach *= 2
    at = np.flatnonzero(rank)
    return at[np.argsort(rank[at], kind="stable")]


def _bound(numbers: np.ndarray, suffixes: np.ndarray, windows: Windows, after: bool) -> np.ndarray:
    """Binary search: the first suffix not before (or, ``after``, behind) each window."""
    low, high = np.zeros(len(windows.table), np.int64), np.full(len(windows.table), len(suffixes))
    inside = np.arange(WINDOW) < windows.length[:, None]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = numbers[suffixes[np.minimum(middle, len(suffixes) - 1)][:, None] + np.arange(WINDOW)]
        differs = (found != windows.table) & inside
        first = differs.argmax(axis=1)
        row = np.arange(len(first))
        before = np.where(differs[row, first], found[row, first] < windows.table[row, first], after)
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def find(windows: Windows, texts: pa.Array) -> tuple[np.ndarray, list, list]:
    """Word counts, verbatim passages and matched items of each text."""
    hashes, offsets = words(texts)
    n_texts = len(texts)
    number = np.searchsorted(windows.vocabulary, hashes)
    known = np.append(windows.vocabulary, np.uint64(0))[number] == hashes
    text = np.repeat(np.arange(n_texts), np.diff(offsets))
    numbers = np.zeros(len(hashes) + n_texts + 2 * WINDOW, np.int64)  # a 0 closes every text
    numbers[np.arange(len(hashes)) + text] = np.where(known, number + 1, 0)
    suffixes = suffix_array(numbers, WINDOW)
    passages, items = [[] for _ in range(n_texts)], [[] for _ in range(n_texts)]
    if len(suffixes):
        low, high = (_bound(numbers, suffixes, windows, after) for after in (False, True))
        at = suffixes[ragged(low, high - low)]
        window = np.repeat(np.arange(len(low)), high - low)
        borders = offsets + np.arange(n_texts + 1)  # where texts begin in numbers
        change = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + windows.length[window], -1)
        starts, ends = runs(np.cumsum(change)[:borders[-1]] > 0, borders)
        for k, start, end in zip(np.searchsorted(borders, starts, "right") - 1, starts, ends):
            passages[k].append({"start": start - borders[k], "length": end - start})
        pairs = np.unique(np.stack([np.searchsorted(borders, at, "right") - 1, window]), axis=1)
        counts = np.diff(windows.item_starts)[pairs[1]]
        found = np.unique(np.stack([np.repeat(pairs[0], counts),
                                    windows.items[ragged(windows.item_starts[pairs[1]], counts)]]), axis=1)
        for k, item in found.T:
            items[k].append(windows.item_ids[item])
    return np.diff(offsets), passages, items


def _search(windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                n_words, passages, items = find(windows.value, batch.column(1).slice(begin, end - begin))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(n_words, pa.int64()),
                     pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                     pa.array(items, pa.list_(pa.string()))],
                    ["doc_id", "n_words", "passages", "items"])
    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Verbatim benchmark passages in each of ``docs`` (doc_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    without ASCII case.  A window is 13 words of a benchmark item in a row, or
    all words of a shorter item.  ``passages`` are the runs of document words
    that windows cover (first word and length), ``items`` the ids of the items,
    one for each benchmark row, null ids left out.  Null and wordless texts match nothing.  The benchmark is
    searched for in blocks of about 1 MB, each in one pass over the documents.
    """
    spark = docs.sparkSession
    benchmark = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // BLOCK_BYTES) or 1
    passes = []
    for block in range(n_blocks):
        rows = benchmark.where(F.expr(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}")).collect()
        windows = Windows([row.item_id for row in rows], [row.text for row in rows])
        if len(windows.table) or not passes and block == n_blocks - 1:
            passes.append(docs.select("doc_id", "text").mapInArrow(
                _search(spark.sparkContext.broadcast(windows)), MATCHES))
    matches = passes[0]
    for more in passes[1:]:
        matches = matches.unionAll(more)
    if len(passes) > 1:  # one row per document and block
        matches = matches.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("passages")).alias("passages"),
            F.flatten(F.collect_list("items")).alias("items"))
    return matches.withColumn("n_hit", F.expr(COVERED))


def is_contaminated() -> Column:
    """At least one word in twenty stands in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that benchmark passages contaminate."""
    bad = benchmark_matches(docs, benchmark).where(is_contaminated()).select("doc_id")
    return docs.join(bad.hint("merge"), "doc_id", "left_anti")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items in every document under ``root``, one row each."""
    matches = benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"),
                                spark.read.parquet(f"{root}/benchmark.parquet"))
    return matches.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), "passages")
