"""Documents joined by the overlap of their word shingles, with token-combination prefixes.

Two similar sets differ in few shingles, so the rarest shingles of both, their
prefixes, must share some.  Rare shingles are indexed one by one.  Frequent ones
are indexed in pairs, for which the prefix grows by one shingle per class of
pairs.  Every candidate is verified on the full sets.

Members of a crowded index entry are compared with a central one first, then with
a growing number of others, and only while links do not connect them yet.  So the
comparisons follow the number of index rows, not the square of a group's size.
"""

from __future__ import annotations

import bisect
import functools
import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.components import connected_components
from storepulse.llm.textbytes import SpanHash, mix, ragged, runs, slices, text_bytes
from storepulse.sources.sinks import materialize, new_run_dir, shuffles_removed

FREQUENT = 16  # documents that hold a shingle which is indexed in pairs
PAIRED_FROM = 10  # smaller sets have too few shingles to grow a prefix
CLASS_SIZE = 40  # shingles of a set for each class of pairs
PAIRS_EACH = 4  # candidate pairs per row of an index entry, above which its documents meet only some others first
_bytes = np.arange(256, dtype=np.uint8)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
SPACE = np.isin(_bytes, [9, 10, 11, 12, 13, 32])


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending 64-bit hashes of each text's distinct shingles, and where each text's begin."""
    data, offsets = text_bytes(column)
    starts, ends = runs(~SPACE[data], offsets)
    words = SpanHash(SpanHash(LOWER[data])(starts, ends))
    offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(offsets)
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    first = ragged(offsets[:-1], counts)
    hashes = words(first, np.minimum(first + size, np.repeat(offsets[1:], counts)))
    begins = np.append(0, np.cumsum(counts))
    for a, b in zip(begins, begins[1:]):
        hashes[a:b].sort()
    new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    new[begins[:-1][counts > 0]] = True
    return hashes[new], np.append(0, np.cumsum(new))[begins]


def _lists(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(values.view(np.int64)))


def _spare(n, percent: int):
    """How many shingles of a set of ``n`` a linked set may lack."""
    return n - -(-percent * n // 100)


def _sign(size: int, percent: int):
    """Size and key of each set, and its lowest hashes: as many as may be missing and a twentieth more."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                hashes, begins = shingle_sets(batch.column(1).slice(begin, end - begin), size)
                n = np.diff(begins)
                keys = [np.append(np.uint64(0), np.cumsum(own)) for own in (hashes, mix(hashes + np.uint64(1)))]
                lowest = np.minimum(_spare(n, percent) + -(-n // 20), n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(n),
                     *(pa.array((own[begins[1:]] - own[begins[:-1]]).view(np.int64)) for own in keys),
                     _lists(hashes[ragged(begins[:-1], lowest)], np.append(0, np.cumsum(lowest)))],
                    ["doc_id", "n_shingles", "key", "check", "lowest"])
    return sign


def _full_sets(size: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                hashes, begins = shingle_sets(batch.column(1).slice(begin, end - begin), size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), _lists(hashes, begins)], ["doc_id", "shingles"])
    return read


@functools.cache
def size_levels() -> list[int]:
    """Least sizes of levels, each about a sixteenth above the one before."""
    levels = [1]
    while levels[-1] < 1 << 40:
        levels.append(levels[-1] + max(levels[-1] // 16, 1))
    return levels


def level_of(n: int) -> int:
    return bisect.bisect_right(size_levels(), n) - 1


def prefix_entries(n: int, documents: list[int], shingles: list[int], spare: int,
                   levels: tuple[int, int]) -> Iterator[tuple[int, int]]:
    """Index entries of a set of ``n`` shingles, of which other sets also hold ``shingles``.

    These come by the number of ``documents`` that hold them, then by hash; all
    that only this set has come before.  Each rare shingle and each pair of
    frequent ones of one class is an entry, until more than ``spare`` shingles
    count.  The first of a class does not count, since it takes two to share a
    pair.  Beside each entry stands how many shingles the set can share with one
    whose first common entry this is.
    """
    counted = own = n - len(shingles)
    least = size_levels()[levels[0]]
    classes = 1 + least // CLASS_SIZE
    earlier = defaultdict(list)
    for place, (often, shingle) in enumerate(zip(documents, shingles), own):
        if counted > spare:
            return
        if often < FREQUENT or least < PAIRED_FROM:
            counted += 1
            yield hash((*levels, shingle)), n - place
            continue
        paired = earlier[shingle % classes]
        counted += bool(paired)
        yield from ((hash((*levels, other, shingle)), n - place + classes) for other in paired)
        paired.append(shingle)


def _index(percent: int):
    """Index entries of sets (doc_id, n_shingles, and the shingles that others hold too).

    A set has entries of its own for each level of sizes that a linked set may
    have, as the larger and as the smaller of the two.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, n, documents, shingles in zip(*(column.to_pylist() for column in batch.columns)):
                own, rows = level_of(n), []
                for other in range(level_of(-(-percent * n // 100)), level_of(100 * n // percent) + 1):
                    for large in (True, False):
                        if other != own and large != (other < own):
                            continue
                        least = max(size_levels()[other], -(-percent * n // 100) if large else n)
                        spare = n - -(-percent * (n + least) // (100 + percent))
                        rows += ((*entry, large) for entry in prefix_entries(
                            n, documents, shingles, spare, (min(own, other), max(own, other))))
                if rows:
                    entries, most, large = zip(*rows)
                    yield pa.RecordBatch.from_pydict({
                        "entry": entries, "most": most, "large": large, "doc_id": [doc_id] * len(rows),
                        "n": [n] * len(rows), "common": [sum(documents) / n] * len(rows)})
    return index


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets overlap by ``percent`` or more."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _links(members: DataFrame, sets: DataFrame, percent: int, path: str) -> DataFrame:
    """Links that connect all similar documents of an entry, directly or through others."""
    links = sets.sparkSession.createDataFrame([], "a long, b long")
    members = materialize(members.withColumn("part", F.col("doc_id")), f"{path}/entries")
    for turn in itertools.count():
        parts = members.groupBy("entry", "part").agg(
            F.count_if("large").cast("double").alias("large"), F.count_if(~F.col("large")).cast("double").alias("small"))
        pairs = F.sum("large") * F.sum("small") - F.sum(F.col("large") * F.col("small"))
        unjoined = materialize(parts.groupBy("entry").agg(
            pairs.alias("pairs"), F.sum(F.col("large") + F.col("small")).alias("size")).where("pairs > 0").select(
            "entry", "size", (F.col("pairs") > PAIRS_EACH * 4 ** turn * F.col("size")).alias("crowded")), f"{path}/open{turn}")
        if unjoined.isEmpty():
            return links
        members = materialize(members.join(unjoined, "entry"), f"{path}/members{turn}")
        # a crowded entry's members meet the one whose shingles are most common, and four times as many others each turn
        crowded = members.where("crowded")
        centre = crowded.groupBy("entry").agg(F.max(F.struct("common", "doc_id")).alias("centre"))
        drawn = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.ceil(F.col("size") / 4 ** turn)) == 0
        some = crowded.join(centre, "entry").where(
            drawn | (F.col("doc_id") == F.col("centre.doc_id"))).dropDuplicates(["entry", "doc_id"]).drop("centre")
        met = members.where("NOT crowded AND NOT large").unionByName(some)
        other = met.select("entry", *(F.col(c).alias(f"{c}_") for c in ("doc_id", "n", "most", "part")))
        possible = (100 + percent) * F.least("most", "most_") >= percent * (F.col("n") + F.col("n_"))
        pairs = members.join(other, "entry").where(
            F.expr("part != part_ AND (crowded OR large AND n_ <= n)") & possible)
        pairs = pairs.select(F.least("doc_id", "doc_id_").alias("a"), F.greatest("doc_id", "doc_id_").alias("b")).distinct()
        links = links.unionAll(materialize(_verified(pairs, sets, percent), f"{path}/links{turn}"))
        if unjoined.where("crowded").isEmpty():
            return links
        part = connected_components(links).withColumnRenamed("node", "doc_id")
        members = crowded.drop("size", "crowded").join(some.select("entry", "doc_id"), ["entry", "doc_id"], "left_anti").join(
            part, "doc_id", "left").withColumn("part", F.coalesce("component", "part")).drop("component")


def _signed_and_linked(texts: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Size of each text's set, and links that connect all similar texts."""
    path = new_run_dir(texts.sparkSession, "shingle_join")
    signed = materialize(texts.mapInArrow(
        _sign(shingle_words, percent), "doc_id long, n_shingles long, key long, check long, lowest array<long>"),
        f"{path}/signed")
    same = ["n_shingles", "key", "check"]
    first = signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = materialize(signed.select("doc_id", *same).join(first, same).where("doc_id != first").select(
        "doc_id", "first"), f"{path}/copies")

    documents = F.count("*").over(Window.partitionBy("shingle")).alias("documents")
    lowest = signed.join(copies, "doc_id", "left_anti").select("doc_id", "n_shingles", F.explode("lowest").alias("shingle"))
    least = F.ceil(F.ceil(F.col("n_shingles") * percent / 100) / 20)  # what the smallest partner must share
    likely = materialize(lowest.select("*", documents).where("documents > 1").groupBy("doc_id", "n_shingles").agg(
        F.count("*").alias("shared")).where(F.col("shared") >= least).select("doc_id"), f"{path}/likely")

    sets = materialize(texts.join(likely.hint("merge"), "doc_id").mapInArrow(
        _full_sets(shingle_words), "doc_id long, shingles array<long>"), f"{path}/sets")
    listed = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = listed.select("*", documents).where("documents > 1").groupBy("doc_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("documents", "shingle"))).alias("held"))
    members = held.select("doc_id", F.col("n").cast("long"), "held.documents", "held.shingle").mapInArrow(
        _index(percent), "entry long, most long, large boolean, doc_id long, n long, common double")
    return signed, _links(members, sets, percent, path).unionAll(copies)


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) whose shingle sets overlap by ``percent`` or more.

    Words are separated by ASCII white space and compared without ASCII case; a
    text of fewer than ``shingle_words`` words is one shingle.  The result has
    doc_id, n_shingles and component_id, the smallest doc_id that links reach.
    Null and blank texts are linked with nothing.  Other columns are ignored.

    Equal sets are joined as one.  Sets whose lowest hashes hardly occur
    elsewhere have no partner and leave before the full sets are compared.
    """
    with shuffles_removed(docs.sparkSession):
        signed, links = _signed_and_linked(docs.select("doc_id", "text"), shingle_words, percent)
        component = connected_components(links).withColumnRenamed("node", "doc_id")
    return signed.select("doc_id", "n_shingles").join(component, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents under ``root``: five-word shingles, 80 percent overlap."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
