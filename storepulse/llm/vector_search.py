"""Exact top-k search by inner product with norm-sorted, rotated vectors.

Vectors are rotated onto the singular directions of the corpus, so that the
first coordinates carry most of every product.  Each task goes through its
vectors by descending length.  The product of the lengths bounds a whole band,
and the partial product plus the lengths of the two remainders bounds a vector
(Cauchy-Schwarz); only vectors whose bound reaches a query's k-th best score
are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096  # queries that one pass over the vectors answers
BAND = 1024  # vectors whose bounds are taken together
SCORES = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors as rows, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    sizes = vectors.value_lengths().to_numpy()
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def _gram(width: int):
    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total))], ["row", "sums"])
    return gram


def singular_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal directions of ``vectors``, strongest first, from their summed
    outer products: ``width`` rows per task reach the driver's sum."""
    sums = vectors.select("vector").mapInArrow(_gram(width), "row long, sums array<double>").select(
        "row", F.posexplode("sums")).groupBy("row", "pos").agg(F.sum("col").alias("sum")).collect()
    gram = np.zeros((width, width))
    for row, column, total in sums:
        gram[row, column] = total
    return np.linalg.eigh(gram)[1][:, ::-1]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, turn = shared.value
        width = queries.shape[1]
        head = max(1, width // 4)
        turned = queries @ turn
        length = np.linalg.norm(queries, axis=1)
        rest = np.linalg.norm(turned[:, head:], axis=1)
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(query_ids)
        least = np.full(len(query_ids), -np.inf)  # k-th best score so far
        for batch in batches:
            for begin in range(0, batch.num_rows, BAND):
                part = batch.slice(begin, BAND)
                ids, rows = part.column(0).to_numpy(), _matrix(part.column(1), width)
                lengths = np.linalg.norm(rows, axis=1)
                live = np.flatnonzero(length * lengths.max() * (1 + 1e-9) + 1 >= least)
                if not len(live):
                    continue
                own = rows @ turn
                bound = turned[live, :head] @ own[:, :head].T + np.outer(
                    rest[live], np.linalg.norm(own[:, head:], axis=1))
                slack = 1 + 1e-9 * np.outer(length[live], lengths)  # rounding of the rotation
                open_ = (bound + slack >= least[live, None]) & (query_ids[live, None] != ids)
                for query, chosen in zip(live, open_):
                    if chosen.any():
                        scores = rows[chosen] @ queries[query]  # whole numbers, exact below 2**53
                        known = found[query]
                        found[query] = _best(np.append(known[0], ids[chosen]), np.append(known[1], scores), k)
                        if len(found[query][0]) == k:
                            least[query] = found[query][1][-1]
        sizes = [len(ids) for ids, _ in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(query_ids, sizes)), pa.array(np.concatenate([f[0] for f in found])),
             pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))], ["query_id", "vec_id", "score"])
    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, per query.

    Both tables have vec_id and ``vector``, an array of whole numbers; a vector
    is not its own match, shorter vectors count as filled up with zeros, and
    ties go to the smaller id.  Queries are taken in blocks of about 4,096, each
    broadcast and met with all vectors once.  Null vectors take no part.
    """
    vectors = vectors.where("vector IS NOT NULL").select("vec_id", "vector")
    queries = queries.where("vector IS NOT NULL").select("vec_id", "vector")
    n_queries, width = queries.count(), vectors.agg(
        F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    width = max(width, 1)
    turn = singular_directions(vectors, width)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    by_length = vectors.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(
        F.desc("length")).select("vec_id", "vector")
    n_blocks = -(-n_queries // QUERY_BLOCK) or 1
    best = None
    for block in range(n_blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block).toArrow()
        packed = (rows["vec_id"].to_numpy(), _matrix(rows["vector"].combine_chunks(), width), turn)
        found = by_length.mapInArrow(_search(vectors.sparkSession.sparkContext.broadcast(packed), k), SCORES)
        best = found if best is None else best.unionAll(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Ten best matches of every hundredth embedding under ``root``, all rows searched.

    Components become floor(1024 * x).  Vectors that are null or hold a null or
    non-finite component take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double")).alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
