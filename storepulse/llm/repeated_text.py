"""Removal of repeated passages with distributed suffix arrays.

A passage of 100 bytes is anchored at the 24-byte gram in it whose hash is
lowest, so equal passages have equal anchors wherever they stand.  Passages
with one anchor form a stretch of text.  Stretches with equal bytes are settled
by a hash.  The others of an anchor are sorted as suffixes, once to the right
and once to the left of it: two passages are equal if they reach equally far
to the left and fall into one group on both sides.  Where very many stretches
share an anchor, they are first dealt by the bytes that their passages have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.suffix_sort import sort_suffixes
from storepulse.llm.textbytes import SpanHash, mix, ragged, runs, slices, text_bytes
from storepulse.sources.sinks import materialize, new_run_dir

MATCH, GRAM = 100, 24
LEFT = MATCH - GRAM  # how far a passage can begin before its anchor
PLACE_BITS = 32
CROWDED = 1000  # different stretches of one anchor above which they are dealt further
REACH = 11  # of those, passages that begin within so many bytes stay together
STRETCH = "gram long, content long, doc_id long, start int, n int, lead int, settled boolean"
_names = [field.split()[0] for field in STRETCH.split(", ")]


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor: first passage, number of passages, anchor
    place and hash of the anchor's gram."""
    none = np.zeros(0, np.int64)
    sizes = np.diff(offsets)
    if not (sizes >= MATCH).any():
        return none, none, none, none.view(np.uint64)
    place = np.arange(len(data) - GRAM + 1)
    hashes = SpanHash(data)(place, place + GRAM)
    low_bits = np.uint64((1 << PLACE_BITS) - 1)
    lowest, width = hashes & ~low_bits | place.astype(np.uint64), 1
    while width * 2 <= LEFT + 1:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), width * 2
    rest = LEFT + 1 - width
    anchor = (np.minimum(lowest[:len(lowest) - rest], lowest[rest:]) & low_bits).astype(np.int64)
    change = np.zeros(len(data) + 1, np.int64)
    long = sizes >= MATCH
    np.add.at(change, offsets[:-1][long], 1)
    np.add.at(change, offsets[1:][long] - MATCH + 1, -1)
    whole = np.cumsum(change)[:len(anchor)] > 0  # passages that lie in one text
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(new)
    number = np.cumsum(whole)
    return first, np.diff(np.append(number[first] - 1, number[-1])), anchor[first], hashes[anchor[first]]


def _firsts(content: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows are the earliest with their content."""
    order = np.lexsort((start, doc_id, content))
    first = np.zeros(len(content), bool)
    first[order] = np.append(True, content[order][1:] != content[order][:-1])[:len(order)]
    return first


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in slices(batch.column(1)):
            data, offsets = text_bytes(batch.column(1).slice(begin, end - begin))
            first, n, anchor, gram = stretches(data, offsets)
            content = mix(SpanHash(data)(first, first + n + MATCH - 1)
                          + (anchor - first).astype(np.uint64)).view(np.int64)
            text = np.searchsorted(offsets, first, "right") - 1
            doc_id, start = batch.column(0)[begin:end].to_numpy()[text], first - offsets[text]
            fresh = _firsts(content, doc_id, start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)[fresh]), pa.array(content[fresh]), pa.array(doc_id[fresh]),
                 pa.array(start[fresh].astype(np.int32)), pa.array(n[fresh].astype(np.int32)),
                 pa.array((anchor - first)[fresh].astype(np.int32)), pa.array(np.zeros(fresh.sum(), bool))], _names)
            # repeats within this slice are settled here; runs of them travel as one row
            again = np.flatnonzero(~fresh)
            joins = np.zeros(len(again), bool)
            joins[1:] = (np.diff(again) == 1) & (text[again][1:] == text[again][:-1])
            heads = np.flatnonzero(~joins)
            total = np.add.reduceat(n[again], heads) if len(again) else n[again]
            heads = again[heads]
            spread = mix(doc_id[heads].view(np.uint64) + heads.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(spread), pa.array(spread), pa.array(doc_id[heads]), pa.array(start[heads].astype(np.int32)),
                 pa.array(total.astype(np.int32)), pa.array(np.zeros(len(heads), np.int32)),
                 pa.array(np.ones(len(heads), bool))], _names)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep repeated stretches (settled) and those that share an anchor with others."""
    table = pa.Table.from_batches(list(batches), pa.schema(list(zip(_names, [
        pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()])))).combine_chunks()
    settled = table["settled"].to_numpy()
    yield from table.filter(pa.array(settled)).to_batches()
    table = table.filter(pa.array(~settled))
    gram, content, doc_id, start = (table[k].to_numpy() for k in _names[:4])
    fresh = _firsts(content, doc_id, start)
    _, which, kinds = np.unique(gram[fresh], return_inverse=True, return_counts=True)
    open_ = np.zeros(len(gram), bool)
    open_[np.flatnonzero(fresh)[kinds[which] > 1]] = True
    crowded = np.zeros(len(gram), bool)
    crowded[np.flatnonzero(fresh)[kinds[which] > CROWDED]] = True
    table = table.set_column(6, "settled", pa.array(~open_)).set_column(
        1, "content", pa.array(np.zeros(len(gram), np.int64)))
    yield from table.filter(pa.array((open_ | ~fresh) & ~crowded)).to_batches()
    yield _divide(table.filter(pa.array(crowded)))


def _divide(table: pa.Table) -> pa.RecordBatch:
    """Cut stretches by how far before the anchor passages begin; ``content`` numbers the parts from 1."""
    gram, _, doc_id, start, n, lead, _ = (column.to_numpy() for column in table.columns)
    least = lead - n + 1
    counts = lead // REACH - least // REACH + 1
    row = np.repeat(np.arange(len(gram)), counts)
    part = ragged(least // REACH, counts)
    most = np.minimum(lead[row], part * REACH + REACH - 1)
    size = most - np.maximum(least[row], part * REACH) + 1
    return pa.RecordBatch.from_arrays(
        [pa.array(gram[row]), pa.array(part + 1), pa.array(doc_id[row]),
         pa.array((start[row] + lead[row] - most).astype(np.int32)), pa.array(size.astype(np.int32)),
         pa.array(most.astype(np.int32)), pa.array(np.zeros(len(row), bool))], _names)


def _dealt(text: bytes, gram: np.ndarray, part: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Keys that equal passages share: the gram, and for parts also all bytes common to their passages."""
    cut = np.flatnonzero(part)
    if len(cut):
        begin = anchor[cut] - (part[cut] - 1) * REACH
        common = SpanHash(np.frombuffer(text, np.uint8))(begin, begin + MATCH - REACH + 1)
        gram = gram.copy()
        gram[cut] = mix(common + part[cut].astype(np.uint64)).view(np.int64)
    return gram


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each open stretch, one row each."""
    for batch in batches:
        for k in range(batch.num_rows):
            text, parts = batch.column(1)[k].as_py().encode(), batch.column(2)[k].values
            gram, part, start, n, lead = (parts.field(name).to_numpy() for name in ("gram", "content", "start", "n", "lead"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_dealt(text, gram, part, start + lead)), pa.array([batch.column(0)[k].as_py()] * len(parts), pa.int64()),
                 parts.field("start"), parts.field("n"), parts.field("lead"),
                 pa.array([text[a:a + m + MATCH - 1] for a, m in zip(start.tolist(), n.tolist())], pa.binary())],
                ["gram", "doc_id", "start", "n", "lead", "bytes"])


def repeated_passages(doc_id: np.ndarray, start: np.ndarray, n: np.ndarray, lead: np.ndarray,
                      stretch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Passages of the stretches that equal an earlier one, as row and place in the row.

    Rows are in ascending order of doc_id and start; ``lead`` bytes stand before
    each anchor.
    """
    rows = len(stretch)
    right, left = np.zeros((rows, 104), np.uint8), np.zeros((rows, 80), np.uint8)
    data = np.frombuffer(b"".join(stretch), np.uint8)
    sizes = np.array([len(s) for s in stretch])
    begin = np.cumsum(sizes) - sizes
    after = sizes - lead
    right[np.arange(104) < after[:, None]] = data[ragged(begin + lead, after)]
    left[np.arange(80) < lead[:, None]] = data[ragged(begin, lead)]
    left = np.take_along_axis(left, np.maximum(lead[:, None] - 1 - np.arange(80), 0), axis=1)  # read backwards
    left[np.arange(80) >= lead[:, None]] = 0
    (right_order, right_shared), (left_order, left_shared) = sort_suffixes(right), sort_suffixes(left)
    found = []
    for before in range(LEFT + 1):  # passages that begin so many bytes before their anchors
        own = np.flatnonzero((before <= lead) & (before > lead - n))
        if len(own) > 1:
            sides = []
            for order, shared, depth in ((right_order, right_shared, MATCH - before), (left_order, left_shared, before)):
                group = np.empty(rows, np.int64)
                group[order] = np.cumsum(shared < depth)
                sides.append(group[own])
            key = sides[0] * (rows + 1) + sides[1]
            order = np.argsort(key, kind="stable")
            again = order[1:][key[order][1:] == key[order][:-1]]
            found.append(np.stack([own[again], lead[own[again]] - before]))
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 2


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None or not len(table):
        return
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_id, start, n, lead = (table[k].to_numpy() for k in ("doc_id", "start", "n", "lead"))
    row, place = repeated_passages(doc_id, start, n, lead, table["bytes"].to_pylist())
    order = np.lexsort((place, row))
    row, place = row[order], place[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    heads = np.flatnonzero(new)
    yield pa.RecordBatch.from_arrays(
        [pa.array(doc_id[row[heads]]), pa.array((start[row[heads]] + place[heads]).astype(np.int32)),
         pa.array(np.diff(np.append(heads, len(row))).astype(np.int32))], ["doc_id", "start", "n"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in slices(batch.column(1)):
            data, offsets = text_bytes(batch.column(1).slice(begin, end - begin))
            parts = batch.column(2).slice(begin, end - begin)
            text = np.repeat(np.arange(end - begin), parts.value_lengths().fill_null(0).to_numpy())
            start = parts.flatten().field("start").to_numpy() + offsets[:-1][text]
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + parts.flatten().field("n").to_numpy() + MATCH - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            first, last = runs(gone, offsets)
            of = np.searchsorted(first, offsets)
            spans = pa.StructArray.from_arrays(
                [pa.array(first - np.repeat(offsets[:-1], np.diff(of))), pa.array(last - first)], ["start", "length"])
            left = np.append(0, np.cumsum(~gone))[offsets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, end - begin), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(pa.array(of, pa.int32()), spans),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - begin, [
                     None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])]).cast(pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of ``docs`` (doc_id, text) in a 100-byte passage that also
    starts earlier, in a smaller doc_id or further up in the same text.

    One row per document: doc_id, n_bytes, ``removed`` (runs of removed bytes) and
    ``kept``, the bytes left.  Passages are judged on the given texts, not on what
    is left of them.  Null texts count as empty and keep nothing.
    """
    path = new_run_dir(docs.sparkSession, "repeated_text")
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = materialize(texts.mapInArrow(_cut, STRETCH).repartition("gram").mapInArrow(_settle, STRETCH), f"{path}/found")
    asked = found.where("NOT settled").groupBy("doc_id").agg(
        F.collect_list(F.struct("gram", "content", "start", "n", "lead")).alias("parts"))
    resolved = texts.join(asked.hint("merge"), "doc_id").mapInArrow(
        _extract, "gram long, doc_id long, start int, n int, lead int, bytes binary").repartition("gram").mapInArrow(
        _resolve, "doc_id long, start int, n int")
    repeats = found.where("settled").select("doc_id", "start", "n").unionAll(resolved).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n")).alias("repeats"))
    return texts.join(repeats.hint("merge"), "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, removed array<struct<start:long,length:long>>, kept binary")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    A character that a cut splits is dropped, as are replacement characters in a
    cut text.  Documents of which nothing is left are dropped; a column n_chars
    follows the text.
    """
    kept = without_repeats(docs).where("size(removed) > 0").select(
        "doc_id", F.expr("replace(make_valid_utf8(CAST(kept AS STRING)), '\ufffd', '')").alias("rest"))
    cut = docs.join(kept.hint("merge"), "doc_id", "left").where("rest IS NULL OR rest != ''")
    new = {"text": F.coalesce("rest", "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("rest").isNull(), F.col("n_chars")).otherwise(F.length("rest"))
    return cut.withColumns(new).select(docs.columns)


def repeated_text_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document under ``root`` repeats earlier text, and a digest of the rest."""
    return without_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
