"""Shared beginnings of conversations as a prefix trie, summed up in depth bands.

Every distinct beginning of a conversation is a node.  Totals over subtrees are
built band by band: a node adds its value only to its ancestors within a band of
``BAND`` levels, the tops of all bands form a smaller trie that is summed the
same way, and their finished totals then reach the ancestors in the band above.
A trie of depth d so takes about log(d) turns, and no row multiplies more than
``BAND`` times, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.changes import assign_ids
from storepulse.sources.sinks import materialize, new_run_dir

BAND = 16
SEGMENT = 1024  # turns whose running hash one window computes
PIECE = 1 << 16  # conversation ids that one piece of a list holds
WORD = r"[^\x20\x09-\x0D]+"


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``place``, each one's number from 1.

    A conversation's turns go by ``turn``, null first, then by role and text.  A
    null role or text becomes empty; rows without conv_id are left out.  Ranges of
    the order are numbered side by side, so one long conversation fills no task.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ranked = assign_ids(rows, ["conv_id", "turn", "role", "text"], 0, "rank")
    before = ranked.groupBy("conv_id").agg((F.min("rank") - 1).alias("before"))
    return ranked.join(before, "conv_id").select("conv_id", (F.col("rank") - F.col("before")).alias("place"), "role", "text")


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: a 128-bit key of the turns so far (key, check)."""
    hashed = turns.select(
        "conv_id", F.col("place").alias("depth"), F.floor(F.col("place") / SEGMENT).alias("segment"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        F.xxhash64("place", "role", "text").alias("key"),
        F.xxhash64(F.lit("check"), "text", "place", "role").alias("check"))
    keys = ["key", "check"]
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = hashed.groupBy("conv_id", "segment").agg(*(F.bit_xor(k).alias(k) for k in keys)).select(
        "conv_id", "segment", *(F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"{k}_before") for k in keys))
    so_far = Window.partitionBy("conv_id", "segment").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return hashed.select("conv_id", "segment", "depth", "words", *(F.bit_xor(k).over(so_far).alias(k) for k in keys)).join(
        before, ["conv_id", "segment"]).select(
        "conv_id", "depth", "words", *(F.col(k).bitwiseXOR(F.col(f"{k}_before")).alias(k) for k in keys))


def _subtree_sums(paths: DataFrame, values: DataFrame, path: str) -> DataFrame:
    """Sums of each node's ``values`` (conv_id, depth and numbers) over its subtree.

    ``paths`` holds conv_id, depth and ``node``: the conv_id that names the node
    which a conversation passes at that depth.
    """
    names = values.columns[2:]
    band = F.floor(F.col("depth") / BAND).alias("band")
    steps = paths.select("conv_id", "node", F.col("depth").alias("at"), band)
    sums = [F.sum(name).alias(name) for name in names]
    own = materialize(
        values.select("*", band).join(steps, ["conv_id", "band"]).where("at <= depth")
        .groupBy(F.col("node").alias("conv_id"), F.col("at").alias("depth")).agg(*sums), path)
    tops = own.where(F.col("depth") % BAND == 0).withColumn("depth", F.floor(F.col("depth") / BAND))
    if tops.where("depth > 0").isEmpty():
        return own
    totals = _subtree_sums(
        paths.where(F.col("depth") % BAND == 0).withColumn("depth", F.floor(F.col("depth") / BAND)), tops, f"{path}_")
    above = totals.where("depth > 0").select("conv_id", (F.col("depth") - 1).alias("band"), *names).join(
        steps, ["conv_id", "band"]).select(F.col("node").alias("conv_id"), F.col("at").alias("depth"), *names)
    return materialize(own.unionByName(above).groupBy("conv_id", "depth").agg(*sums), f"{path}_all")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of sorted rows (node, depth, conv_id) into texts of one node each."""
    for batch in batches:
        node, depth, ids = (column.to_pylist() for column in batch.columns)
        begin = 0
        while begin < len(ids):
            end = begin + 1
            while end < len(ids) and end - begin < PIECE and (node[end], depth[end]) == (node[begin], depth[begin]):
                end += 1
            yield pa.RecordBatch.from_pydict({
                "node": [node[begin]], "depth": [depth[begin]], "first": [ids[begin]],
                "ids": [",".join(map(str, ids[begin:end]))]})
            begin = end


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces (node, depth, first, ids), which come in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, depth, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if current == (node, depth):
                digest.update(b"," + ids.encode())
                continue
            if current:
                done.append((*current, digest.hexdigest()))
            current, digest = (node, depth), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "depth", "ends_sha256"])
    if current:
        yield pa.RecordBatch.from_pydict(
            {"conv_id": [current[0]], "depth": [current[1]], "ends_sha256": [digest.hexdigest()]})


def conversation_trie(conv_ids: DataFrame, turns: DataFrame) -> DataFrame:
    """The prefix trie of numbered ``turns`` (see ``number_turns``), one row per node.

    ``conv_ids`` lists every conversation, also those without turns.  A node is a
    distinct sequence of first turns by role and text; its name is the smallest
    conv_id that begins so, with its depth.  Columns: conv_id, depth,
    parent_conv_id (null at the root), n_convs, n_children, n_leaves (ends of the
    trie below or at the node), saved_tokens (words that need not be processed
    again when conversations share their beginnings, over the subtree) and
    ends_sha256 (of the ascending, comma-joined conv_ids that end at the node).
    Without conversations there is no row.
    """
    path = new_run_dir(turns.sparkSession, "conversation_trie")
    root = conv_ids.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().select(
        "conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "words", "key", "check")))
    begun = materialize(_beginnings(turns).unionByName(root), f"{path}/begun")
    key = ["depth", "key", "check"]
    named = begun.groupBy(*key).agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.min("words").alias("words"))
    named = materialize(named, f"{path}/named")
    paths = materialize(begun.join(named.select(*key, "node"), key).select("conv_id", "depth", "node"), f"{path}/paths")

    parents = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    nodes = named.select(F.col("node").alias("conv_id"), "depth", "n_convs", "words").join(
        parents, ["conv_id", "depth"], "left")
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]), f"{path}/nodes")
    sums = _subtree_sums(paths, nodes.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), f"{path}/sums")

    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select(
        "end.node", "end.depth", "conv_id")
    pieces = last.repartitionByRange("node", "depth", "conv_id").sortWithinPartitions("node", "depth", "conv_id").mapInArrow(
        _pieces, "node long, depth long, first long, ids string")
    ends = pieces.repartition("node", "depth").sortWithinPartitions("node", "depth", "first").mapInArrow(
        _digests, "conv_id long, depth long, ends_sha256 string")
    return nodes.join(sums, ["conv_id", "depth"]).join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
