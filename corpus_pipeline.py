"""Pipeline from raw documents to packed training sequences.

Each stage reads what the one before it kept, written as Parquet in between, so
a failed run loses one stage at most and no stage recomputes another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm.decontamination import remove_contaminated
from storepulse.llm.near_duplicates import drop_near_duplicates
from storepulse.llm.packing import pack_documents
from storepulse.llm.quality import keep_good
from storepulse.llm.repeated_text import drop_repeats
from storepulse.llm.token_files import read_vocabulary
from storepulse.sources.sinks import materialize, new_run_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus."""
    return drop_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold little or no benchmark text."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    vocabulary = read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return pack_documents(docs, vocabulary, end_id=0)


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the packed pieces."""
    path = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for turn, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{path}/{turn}")
    return docs
