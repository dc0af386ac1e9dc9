"""Token-id files: a corpus tokenized once, packed and read back by range.

``write_token_ids`` lays the documents out in ascending id order and writes
Parquet files whose rows hold one document each: its ids as Simple-8b words,
the word offset of every block, and the document's place in its shard.  Spark
commits the files, so a lost executor leaves no half-written shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm import simple8b
from storepulse.llm.encoder import encoder
from storepulse.llm.textbytes import slices, text_bytes
from storepulse.sources.sinks import new_run_dir

FILE_SCHEMA = ("doc_id long, shard int, shard_start long, n_tokens long, "
               "words binary, block_offsets array<int>")


def read_vocabulary(path: str) -> str:
    """A tokenizer file (a few MB at most), read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def write_token_ids(docs: DataFrame, vocabulary: str, end_id: int, path: str) -> None:
    """Encode ``docs`` (doc_id, text) and write their token files to ``path``.

    A null or empty text leaves the end id alone.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(shared.value)
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                ids, offsets = encode_texts(*text_bytes(batch.column(1).slice(begin, end - begin)))
                sizes = np.diff(offsets) + 1
                ids = np.insert(ids, offsets[1:], np.uint32(end_id))
                ends = np.cumsum(sizes)
                words, block_starts, first = simple8b.encode(ids, np.append(0, ends))
                rows = []
                for k in range(end - begin):
                    own = block_starts[first[k]:first[k + 1] + 1]
                    rows.append((words[own[0]:own[-1]].tobytes(), own[:-1] - own[0]))
                packed, blocks = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array([shard] * len(rows), pa.int32()),
                     pa.array(start + ends - sizes), pa.array(sizes), pa.array(packed, pa.binary()),
                     pa.array(blocks, pa.list_(pa.int32()))],
                    ["doc_id", "shard", "shard_start", "n_tokens", "words", "block_offsets"])
                start += int(ends[-1])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, FILE_SCHEMA).write.parquet(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit integers)."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))  # a row per written file
    shards = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                sizes = part.column(3).to_numpy()
                packed = [np.frombuffer(w.as_buffer(), np.uint64) for w in part.column(4)]
                shifts = np.append(0, np.cumsum([len(w) for w in packed]))
                blocks = part.column(5)
                block_starts = blocks.flatten().to_numpy() + np.repeat(
                    shifts[:-1], blocks.value_lengths().to_numpy())
                ids = simple8b.decode(np.concatenate(packed), block_starts, simple8b.block_sizes(sizes))
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    part.columns[:4] + [pa.array([ids[b - n:b].tobytes() for b, n in zip(ends, sizes)], pa.binary())],
                    ["shard", "doc_id", "shard_start", "n_tokens", "ids"])

    read = files.select("shard", "doc_id", "shard_start", "n_tokens", "words", "block_offsets").mapInArrow(
        decode, "shard int, doc_id long, shard_start long, n_tokens long, ids binary")
    return read.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def token_file_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write token files of every document under ``root`` and check them by reading back.

    One row per document: its first id's place in the corpus, its number of ids
    with the end id, and the CRC-32 of its ids.  ``tokenizers`` is the folder of
    tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    path = new_run_dir(spark, "token_files")
    write_token_ids(spark.read.parquet(f"{root}/documents.parquet"),
                    read_vocabulary(f"{tokenizers}/word_bpe_49k.json"), end_id=1, path=path)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
