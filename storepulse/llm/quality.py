"""Quality classifier: text statistics scored by an additive model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.additive_model import AdditiveModel, fit
from storepulse.llm.textbytes import SpanHash, runs, slices, text_bytes
from storepulse.sources.sinks import materialize, new_run_dir

TRAINING_ROWS = 20_000  # labelled documents that the model is fitted to, at most about so many
KEEP_AT = 0.3
_bytes = np.arange(256)
_is = {name: np.array([test(chr(b)) and b < 128 for b in range(256)]) for name, test in {
    "upper": str.isupper, "lower": str.islower, "digit": str.isdigit, "space": str.isspace}.items()}
NAMES = ["log_bytes", "upper", "digits", "spaces", "marks", "stops", "accented", "bars", "word_length",
         "word_spread", "distinct_words", "distinct_pairs", "repeated_neighbours", "words_with_marks",
         "upper_words", "distinct_lines", "log_line_bytes", "mark_words_worst", "upper_words_worst",
         "distinct_words_worst"]
STRETCH = 40  # words; the worst stretch shows junk inside a long text


def _distinct(keys: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct keys in each row."""
    order = np.lexsort((keys, row))
    keys, row = keys[order], row[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    return np.bincount(row[new], minlength=n)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``NAMES`` per text; null and empty texts are all zeros."""
    data, offsets = text_bytes(column)
    n, sizes = len(column), np.diff(offsets)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask))[offsets]) / np.maximum(sizes, 1)

    upper, lower, digit, space = (_is[k][data] for k in ("upper", "lower", "digit", "space"))
    stop, accented = (data == ord(".")) | (data == ord(",")), data >= 128
    mark = ~(upper | lower | digit | space | stop | accented)
    starts, ends = runs(~space, offsets)
    hashes = SpanHash(data)(starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    words = np.diff(word_offsets)
    text = np.repeat(np.arange(n), words)
    per_word = np.maximum(words, 1)

    def of_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, n) / per_word

    length = ends - starts
    marks = np.append(0, np.cumsum(mark))
    uppers = np.append(0, np.cumsum(upper))
    marked = marks[ends] > marks[starts]
    loud = (uppers[ends] - uppers[starts]) * 2 > length
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    pair = hashes * np.uint64(3) + np.append(hashes[1:], np.uint64(0))
    line_starts, line_ends = runs(data != 10, offsets)
    lines = np.diff(np.searchsorted(line_starts, offsets))
    line_text = np.repeat(np.arange(n), lines)

    place = np.arange(len(hashes)) - word_offsets[:-1][text]
    stretches = np.maximum(words // STRETCH, (words > 0).astype(int))  # the last one takes what is left over
    stretch = np.append(0, np.cumsum(stretches))[text] + np.minimum(place // STRETCH, stretches[text] - 1)
    total = int(stretches.sum())
    stretch_words = np.maximum(np.bincount(stretch, minlength=total), 1)

    def worst(values: np.ndarray) -> np.ndarray:
        highest = np.zeros(n)
        np.maximum.at(highest, np.repeat(np.arange(n), stretches), values / stretch_words)
        return highest

    spread = np.sqrt(np.maximum(of_words(length.astype(float) ** 2) - of_words(length) ** 2, 0))
    distinct = _distinct(hashes, stretch, total)
    return np.stack([
        np.log1p(sizes), share(upper), share(digit), share(space), share(mark), share(stop), share(accented),
        share(data == ord("|")), of_words(length), spread, _distinct(hashes, text, n) / per_word,
        _distinct(pair, text, n) / per_word, of_words(again), of_words(marked), of_words(loud),
        _distinct(SpanHash(data)(line_starts, line_ends), line_text, n) / np.maximum(lines, 1),
        np.log1p(sizes / np.maximum(lines, 1)), worst(np.bincount(stretch, marked, total)),
        worst(np.bincount(stretch, loud, total)), worst(stretch_words - distinct)], axis=1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in slices(batch.column(1), 1 << 20):
            features = text_features(batch.column(1).slice(begin, end - begin))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, end - begin), pa.array(list(features), pa.list_(pa.float64()))],
                ["doc_id", "features"])


def train(measured: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit to documents with features whose ``quality`` is known (doc_id, quality).

    Above ``TRAINING_ROWS`` labelled documents, an even sample by hash is taken.
    """
    known = measured.join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
    share = min(1.0, TRAINING_ROWS / max(known.count(), 1))
    rows = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select(
        "features", "quality").toArrow()
    features = np.array(rows["features"].to_pylist(), float).reshape(-1, len(NAMES))
    return fit(features, rows["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Chance that each of ``docs`` (doc_id, text) is good text, from its text alone.

    The model learns from ``labels`` (doc_id, quality: 1 good, 0 bad) of the
    documents for which ``learn_from`` holds.  ``predicted`` is 1 from a score of
    0.3 on.  Null texts are scored as empty; without labels every score is 0.5.
    """
    spark = docs.sparkSession
    measured = materialize(docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, features array<double>"),
                           new_run_dir(spark, "quality"))
    model = spark.sparkContext.broadcast(
        train(measured if learn_from is None else measured.where(learn_from), labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(1).flatten().to_numpy().reshape(-1, len(NAMES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.value.scores(features))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= KEEP_AT).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects."""
    rejected = score_quality(docs, labels).where("predicted = 0").select("doc_id")
    return docs.join(rejected.hint("merge"), "doc_id", "left_anti")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document under ``root``.

    Labels of four fifths of the documents are learned from; ``held_out`` marks
    the rest.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_quality(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/labels.parquet"), learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
