"""Alignment of the tokens that two tokenizers cut from the same texts.

Documents are shuffled by their full text, so each distinct text is tokenized
and aligned once and counts for all its copies.  Within a text each distinct
word is looked up, as both tokenizers end a token between words.

Groups are the shortest stretches of bytes that begin and end between tokens of
both tokenizers.  All tokens of one side in a group are linked with all of the
other.  How many documents hold an id pair linked is counted over the corpus,
then read back for slices of texts that share one list of pairs.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from storepulse.llm.encoder import word_starts
from storepulse.llm.textbytes import SpanHash, ragged, slices, text_bytes
from storepulse.llm.token_files import read_vocabulary
from storepulse.sources.sinks import materialize, new_run_dir

KEPT_WORDS, LEARNED_AT_ONCE = 200_000, 16_384
SLICE_BYTES = 2 << 20
SLICE_SCHEMA = ("slice long, digest array<string>, n_a array<long>, n_b array<long>, n_groups array<long>, "
                "n_links array<long>, groups_sha256 array<string>, doc_words array<int>, word array<int>, "
                "times array<int>, word_pairs array<int>, pair array<int>, id_a array<int>, id_b array<int>, "
                "docs array<long>")
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary, which writes each byte as one visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}
    entries = (tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size()))
    return [bytes(byte[c] for c in entry) for entry in entries]


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece; U+2581 stands for a space and <0xHH> for one byte."""
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


class AlignedWords:
    """Both tokenizations of words, their groups and links; known words are kept."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_proto=model)
        self.bytes_a, self.bytes_b = byte_level_tokens(self.a), piece_tokens(self.b)
        self.length_a, self.length_b = (np.array(list(map(len, own))) for own in (self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 5), np.int64)  # n_a, n_b, n_groups, n_links, 1 if bytes are lost
        self.first = np.zeros(1, np.int64)  # of each word's links
        self.links = np.zeros((0, 2), np.int32)

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        ids_a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # the model puts a space before its input, so a letter goes first and its piece is left out
        ids_b = [ids[1:] for ids in self.b.encode(["a" + text for text in texts], num_threads=1)]
        sizes = np.zeros((len(words), 5), np.int64)
        for ids, tokens in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            if b"".join([tokens[i] for own in ids for i in own]) != b"".join(words):
                sizes[:, 4] |= [b"".join([tokens[i] for i in own]) != word for own, word in zip(ids, words)]
        intact = np.flatnonzero(sizes[:, 4] == 0)
        flat, ends = [], []
        for side, (ids, tokens) in enumerate(((ids_a, self.length_a), (ids_b, self.length_b))):
            sizes[intact, side] = [len(ids[k]) for k in intact]
            flat.append(np.array([i for k in intact for i in ids[k]], np.int64))
            ends.append(np.cumsum(tokens[flat[side]]))
        closes = [np.isin(ends[side], ends[1 - side], assume_unique=True) for side in (0, 1)]
        group = [np.cumsum(close) - close for close in closes]  # of each token
        n_groups = int(closes[0].sum())
        n_a, n_b = (np.bincount(own, minlength=n_groups) for own in group)
        word = np.repeat(intact, sizes[intact, 0])[closes[0]]  # of each group
        sizes[:, 2] = np.bincount(word, minlength=len(words))
        sizes[:, 3] = np.bincount(word, n_a * n_b, len(words))
        n_linked = n_b[group[0]]
        links = np.stack([np.repeat(flat[0], n_linked), flat[1][ragged((np.cumsum(n_b) - n_b)[group[0]], n_linked)]], axis=1)

        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        marks = np.concatenate([np.where(closes[0], "|", ","), np.where(closes[1], ";", ",")])[order].tolist()
        parts = [f"{i}{mark}" for i, mark in zip(np.concatenate(flat)[order].tolist(), marks)]
        last = np.cumsum(sizes[:, 0] + sizes[:, 1]).tolist()
        self.groups += ["".join(parts[begin:end]) for begin, end in zip([0, *last], last)]
        self.slots.update(zip(hashes, range(len(self.sizes), len(self.sizes) + len(words))))
        self.sizes = np.concatenate([self.sizes, sizes])
        self.first = np.append(self.first, self.first[-1] + np.cumsum(sizes[:, 3]))
        self.links = np.concatenate([self.links, links.astype(np.int32)])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each word of all texts, and each text's first word."""
        if len(self.slots) > KEPT_WORDS:
            self.forget()
        starts = word_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, sample, which = np.unique(SpanHash(data)(starts, ends), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.slots]
        raw = data.tobytes()
        for begin in range(0, len(new), LEARNED_AT_ONCE):
            part = new[begin:begin + LEARNED_AT_ONCE]
            self._learn([keys[k] for k in part], [raw[starts[i]:ends[i]] for i in sample[part]])
        slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))
        return slots[which], np.searchsorted(starts, offsets)


@functools.lru_cache(maxsize=1)
def aligned_words(vocabulary: str, model: bytes) -> AlignedWords:
    """One per worker process; later tasks reuse the words it knows."""
    return AlignedWords(vocabulary, model)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values``."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _slice(words: AlignedWords, texts: pa.Array, digests: pa.Array, copies: np.ndarray) -> dict[str, list]:
    """Measures of distinct texts, and how many documents hold each of their id pairs."""
    data, offsets = text_bytes(texts)
    offsets = offsets + np.arange(len(offsets))
    spaced = np.full(offsets[-1], 32, np.uint8)  # a space before each text
    inside = np.ones(len(spaced), bool)
    inside[offsets[:-1]] = False
    spaced[inside] = data
    slots, first = words(spaced, offsets)
    sizes = _sums(words.sizes[slots], first)
    intact = sizes[:, 4] == 0
    digest = [hashlib.sha256("".join([words.groups[k] for k in slots[a:b].tolist()])[:-1].encode()).hexdigest()
              if whole else ""
              for a, b, whole in zip(first, first[1:], intact)]

    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    slots, doc = slots[intact[doc]], doc[intact[doc]]
    used, word = np.unique(slots, return_inverse=True)
    per_doc, times = np.unique(doc * len(used) + word, return_counts=True)
    doc, word = np.divmod(per_doc, max(len(used), 1))
    n_links = words.sizes[used, 3]
    links = words.links[ragged(words.first[used], n_links)].astype(np.int64)
    pairs, pair = np.unique(links[:, 0] << 32 | links[:, 1], return_inverse=True)
    begin = np.cumsum(n_links) - n_links
    held = np.unique(np.repeat(doc, n_links[word]) * len(pairs) + pair[ragged(begin[word], n_links[word])])
    holder, which = np.divmod(held, max(len(pairs), 1))
    docs = np.bincount(which, copies[holder], len(pairs)).astype(np.int64)
    sizes[~intact] = 0
    return {"digest": digests, "n_a": sizes[:, 0], "n_b": sizes[:, 1], "n_groups": sizes[:, 2],
            "n_links": sizes[:, 3], "groups_sha256": digest,
            "doc_words": np.bincount(doc, minlength=len(texts)).astype(np.int32), "word": word.astype(np.int32),
            "times": times.astype(np.int32), "word_pairs": n_links.astype(np.int32), "pair": pair.astype(np.int32),
            "id_a": (pairs >> 32).astype(np.int32), "id_b": (pairs & 0xFFFFFFFF).astype(np.int32), "docs": docs}


def _look_up(key: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum up the corpus counts of one slice's links by text."""
    column = {name: texts[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
              for name in ("doc_words", "word", "times", "word_pairs", "pair")}
    values = np.zeros((counts.num_rows, 2), np.int64)
    values[counts["at"].to_numpy()] = np.stack([counts["best"].to_numpy(), counts["docs"].to_numpy()], axis=1)
    per_word = _sums(values[column["pair"]], np.append(0, np.cumsum(column["word_pairs"])))
    per_text = _sums(per_word[column["word"]] * column["times"][:, None], np.append(0, np.cumsum(column["doc_words"])))
    return pa.table({"digest": texts["digest"].combine_chunks().flatten(),
                     "n_best": per_text[:, 0], "count_sum": per_text[:, 1]})


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a piece model (B) line up in ``docs`` (doc_id, text).

    One row per document: doc_id, n_a and n_b tokens, n_groups, n_links, n_best
    (links that more documents share than any other link of their A id, ties
    included), count_sum (documents that hold each link's pair, summed over the
    links) and groups_sha256 (of the groups written ``a1,a2|b1;a3|b2``).  Texts
    are encoded with a space before them.  Null and empty texts, and those that
    either tokenizer does not give back byte by byte, have zeros and an empty
    digest.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "token_alignment")
    shared = spark.sparkContext.broadcast((vocabulary, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligned_words(*shared.value)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            text, digest, copies = batch.columns
            for begin, end in slices(text, SLICE_BYTES):
                n = end - begin
                row = _slice(words, text.slice(begin, n), digest.slice(begin, n),
                             copies.slice(begin, n).to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), *(pa.ListArray.from_arrays([0, len(v)], pa.array(v)) for v in row.values())],
                    ["slice", *row])
                number += 1

    digest = F.sha2(F.col("text").cast("binary"), 256).alias("digest")
    distinct = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = materialize(distinct.select("text", digest, "copies").mapInArrow(align, SLICE_SCHEMA), f"{path}/aligned")

    listed = aligned.select("slice", F.posexplode(F.arrays_zip("id_a", "id_b", "docs")).alias("at", "pair")).select(
        "slice", "at", "pair.*")
    totals = materialize(listed.groupBy("id_a", "id_b").agg(F.sum("docs").alias("docs")), f"{path}/pairs")
    highest = totals.groupBy("id_a").agg(F.max("docs").alias("highest"))
    totals = totals.join(highest, "id_a").select(
        "id_a", "id_b", "docs", (F.col("docs") == F.col("highest")).cast("long").alias("best"))
    counts = listed.drop("docs").join(totals, ["id_a", "id_b"]).select(F.col("slice").alias("reader"), "at", "docs", "best")
    links = aligned.select("slice", "digest", "doc_words", "word", "times", "word_pairs", "pair").groupBy("slice").cogroup(
        counts.groupBy("reader")).applyInArrow(_look_up, "digest string, n_best long, count_sum long")

    sizes = ["digest", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    measures = aligned.select(F.inline(F.arrays_zip(*sizes))).join(links, "digest")
    return docs.select("doc_id", digest).join(measures, "digest", "left").select(
        "doc_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in MEASURES),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens of both tokenizers in every document under ``root``.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(f"{tokenizers}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    return align_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                        read_vocabulary(f"{tokenizers}/byte_bpe_50k.json"), model)
