"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two permutations make a whole signature: the first places every shingle in a
table, the second is the table's order, and each further coordinate reads it
one place on.  A shingle's coordinates therefore lie side by side in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.components import connected_components
from storepulse.llm.textbytes import SpanHash, mix, ragged, runs, slices, text_bytes
from storepulse.sources.sinks import materialize, new_run_dir

BANDS, ROWS = 32, 5  # a pair at 0.8 shares no band with a chance of 3 in a million
PLACES = 1 << 20
ROW_BITS = np.uint64(20)  # the same for every slice, so that a shingle has one hash everywhere
CHUNK_DOCS, CHUNK_BYTES = 128, 2 << 20  # candidates that are compared at once
ANCHORS = 4  # documents of a large family that every chunk of it holds
_bytes = np.arange(256, dtype=np.uint8)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
SPACE = np.isin(_bytes, [9, 10, 11, 12, 13, 32])
_order = np.random.default_rng(9).permutation(PLACES).astype(np.uint32)
COORDINATES = np.lib.stride_tricks.sliding_window_view(
    np.append(_order, _order[:BANDS * ROWS - 1]), BANDS * ROWS)


def shingles(column: pa.Array, size: int) -> np.ndarray:
    """Distinct shingles of ``size`` words of all texts, sorted by text.

    The row number stands in the upper bits of each, a hash in the others.  A
    text with fewer words has one shingle, a text without words none.
    """
    data, offsets = text_bytes(column)
    starts, ends = runs(~SPACE[data], offsets)
    words = SpanHash(SpanHash(LOWER[data])(starts, ends))
    offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(offsets)
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    row = np.repeat(np.arange(len(column), dtype=np.uint64), counts)
    first = ragged(offsets[:-1], counts)
    hashes = words(first, np.minimum(first + size, offsets[1:][row.astype(np.int64)]))
    keys = np.sort(row << np.uint64(64) - ROW_BITS | hashes >> ROW_BITS)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def _rows(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64) - ROW_BITS).astype(np.int64)


def signatures(keys: np.ndarray, n_rows: int) -> np.ndarray:
    """Band hashes (rows x BANDS) of the shingle sets; unused for empty sets."""
    bands = np.zeros((n_rows, BANDS), np.uint64)
    row = _rows(keys)
    hashes = keys << ROW_BITS
    place = (mix(hashes) >> np.uint64(44)).astype(np.int64)
    lowest = np.full((n_rows, BANDS * ROWS), PLACES, np.uint32)
    for begin in range(0, len(keys), 1 << 14):
        part = row[begin:begin + (1 << 14)]
        heads = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        least = np.minimum.reduceat(COORDINATES[place[begin:begin + (1 << 14)]], heads, axis=0)
        lowest[part[heads]] = np.minimum(lowest[part[heads]], least)
    for k in range(BANDS):
        own = np.full(n_rows, k, np.uint64)
        for column in lowest[:, k * ROWS:(k + 1) * ROWS].T:
            own = mix(own * np.uint64(PLACES + 1) + column)
        bands[:, k] = own
    return bands


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1), rows=1 << int(ROW_BITS)):
                n = end - begin
                keys = shingles(batch.column(1).slice(begin, n), size)
                counts = np.bincount(_rows(keys), minlength=n)
                sums = np.append(np.uint64(0), np.cumsum(mix(keys << ROW_BITS)))
                ends = np.cumsum(counts)
                bands = signatures(keys, n).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, n), pa.array(counts),
                     pa.array((sums[ends] - sums[ends - counts]).view(np.int64)),
                     pa.FixedSizeListArray.from_arrays(bands.ravel(), BANDS).cast(pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "content", "bands"])
    return sign


def _compare(size: int, percent: int):
    """Confirm links among the candidates of one group by their full shingle sets."""
    def compare(group: pa.Table) -> pa.Table:
        doc_id, side = group["doc_id"].to_numpy(), group["side"].to_numpy()
        n = len(doc_id)
        keys = shingles(group["text"].combine_chunks(), size)
        row, hashes = _rows(keys), keys << ROW_BITS
        sizes = np.bincount(row, minlength=n)
        order = np.argsort(hashes, kind="stable")
        row, hashes = row[order], hashes[order]
        code = np.cumsum(np.append(True, hashes[1:] != hashes[:-1])) - 1
        often = np.bincount(code) > 1  # only shared shingles can add to an intersection
        row, code = row[often[code]], (np.cumsum(often) - 1)[code[often[code]]]
        shared = np.zeros((n, n), np.float32)
        for begin in range(0, int(often.sum()), 4096):
            a, b = np.searchsorted(code, [begin, begin + 4096])
            sets = np.zeros((n, 4096), np.float32)
            sets[row[a:b], code[a:b] - begin] = 1
            shared += sets @ sets.T
        shared = shared.astype(np.int64)
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        if side.any():  # two different chunks: each is compared within itself elsewhere
            linked &= side[:, None] != side
        np.fill_diagonal(linked, True)
        reached, before = np.arange(n), None
        while before is None or (reached != before).any():
            before, reached = reached, np.where(linked, reached, n).min(axis=1)
        hangs = np.flatnonzero(reached != np.arange(n))
        return pa.table({"doc_id": doc_id[hangs], "linked": doc_id[reached[hangs]]})
    return compare


def _chunks(which: Column | bool = True) -> Column:
    """Into how many chunks the rows of a group go for which ``which`` holds."""
    which = F.lit(which)
    return F.greatest(F.ceil(F.count_if(which) / CHUNK_DOCS),
                      F.ceil(F.sum(F.when(which, F.col("bytes"))) / CHUNK_BYTES))


def _loose_and_tied(large: DataFrame, links: DataFrame) -> DataFrame:
    """Chunks of the families in which ``links`` leave loose documents.

    The largest linked part of a family is tied, all others are loose.  Loose
    documents take the first chunks and meet every chunk of the family; tied
    ones meet the loose chunks alone (0 to ``last``).
    """
    tied = connected_components(links.join(large.select("doc_id"), "doc_id", "left_semi"))
    parts = large.join(tied.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "family", "bytes", F.coalesce("component", "doc_id").alias("part"))
    main = parts.groupBy("family", "part").agg(F.count("*").alias("n")).groupBy("family").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"))
    parts = parts.join(main, "family").withColumn("loose", F.col("part") != F.col("main"))
    counts = parts.groupBy("family").agg(
        _chunks(F.col("loose")).alias("loose_chunks"), _chunks(~F.col("loose")).alias("tied_chunks"))
    place = F.xxhash64("doc_id")
    return parts.join(counts.where("loose_chunks > 0"), "family").select(
        "doc_id", F.when(F.col("loose"), F.pmod(place, "loose_chunks")).otherwise(
            F.col("loose_chunks") + F.pmod(place, "tied_chunks")).alias("chunk"),
        (F.col("loose_chunks") - 1 + F.when(F.col("loose"), F.col("tied_chunks")).otherwise(0)).alias("last"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets overlap by ``percent`` or more.

    Words are separated by ASCII white space and compared without ASCII case; a
    text of fewer than ``shingle_words`` words is one shingle.  The result has
    doc_id, n_shingles and component_id, the smallest doc_id that links reach.
    Null and blank texts are linked with nothing.

    Equal sets collapse to one document first.  Documents that share a band are
    gathered into families, which are compared in bounded chunks.  Each chunk of
    a large family also holds the same few anchors, which tie most of the family
    together in one pass over it.  Only documents that stay loose then meet all
    others of the family, so no link between groups is lost.
    """
    path = new_run_dir(docs.sparkSession, "near_duplicates")
    texts = docs.select("doc_id", "text")
    signed = materialize(texts.mapInArrow(
        _sign(shingle_words), "doc_id long, n_shingles long, content long, bands array<long>"), f"{path}/signed")
    filled = signed.where("n_shingles > 0")

    first = filled.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = materialize(filled.select("doc_id", "content").join(first, "content").where("doc_id != first")
                         .select("doc_id", "first"), f"{path}/copies")

    band = (filled.join(copies, "doc_id", "left_anti")
            .select("doc_id", F.explode("bands").alias("band")))
    hub = band.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    family = connected_components(band.join(hub, "band").where("doc_id != hub").select("doc_id", "hub"))

    members = family.select(F.col("node").alias("doc_id"), F.col("component").alias("family")).join(
        texts.hint("merge"), "doc_id")
    members = materialize(members.withColumn("bytes", F.octet_length("text")), f"{path}/members")
    chunked = members.join(members.groupBy("family").agg(_chunks().alias("chunks")), "family")
    large = chunked.where("chunks > 1").select("doc_id", "family", "bytes", "chunks")
    anchors = large.groupBy("family", F.pmod(F.xxhash64("doc_id", "family"), F.lit(ANCHORS))).agg(
        F.min("doc_id").alias("doc_id")).select("doc_id")
    side = F.lit(0).alias("side")
    compare = _compare(shingle_words, percent)
    links = materialize(
        chunked.select("family", F.pmod(F.xxhash64("doc_id"), "chunks").alias("chunk"), side, "doc_id", "text").unionAll(
            chunked.where("chunks > 1").join(anchors, "doc_id", "left_semi").select(
                "family", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)), side, "doc_id", "text"))
        .groupBy("family", "chunk").applyInArrow(compare, "doc_id long, linked long"), f"{path}/links")

    halves = materialize(_loose_and_tied(large, links), f"{path}/halves")
    # chunk c meets each of the chunks listed for it; the smaller of the two comes first
    paired = members.select("doc_id", "family", "text").join(halves, "doc_id").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).select(
        "family", F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b"),
        (F.col("chunk") > F.col("other")).cast("int").alias("side"), "doc_id", "text")
    links = links.unionAll(paired.groupBy("family", "a", "b").applyInArrow(compare, "doc_id long, linked long"))

    component = connected_components(links.unionAll(copies))
    return signed.select("doc_id", "n_shingles").join(
        component.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the first document of each group of near duplicates."""
    extra = near_duplicates(docs, shingle_words, percent).where("component_id != doc_id").select("doc_id")
    return docs.join(extra.hint("merge"), "doc_id", "left_anti")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``root``: three-word shingles,
    85 percent overlap.  ``kept`` marks the first document of each group."""
    groups = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
