"""Ordered buckets: splitting an ordered sequence into ranges of similar size.

Work that needs the order (numbering, running values) runs per bucket in
parallel and is stitched together through one small row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.sources.sinks import materialize, new_run_dir

PLACE_BITS = 33  # Spark's row ids hold the partition above these bits, the place in it below


def in_ordered_buckets(df: DataFrame, order_by: list[str], buckets: int | None = None) -> DataFrame:
    """``df`` with ``_bucket`` and ``_place``, the row's place in its bucket (from 0).

    Bucket order and place agree with ``order_by``, nulls first.  Ranges follow
    all of its columns, so rows that share the first value still spread.  The
    rows are written once, so that every reader sees the same buckets.
    """
    ranged = df.repartitionByRange(*([buckets] if buckets else []), *order_by)
    rows = ranged.sortWithinPartitions(*order_by).withColumn("_row", F.monotonically_increasing_id())
    written = materialize(rows, new_run_dir(df.sparkSession, "ordered_buckets"))
    return written.withColumns({
        "_bucket": F.shiftright("_row", PLACE_BITS),
        "_place": F.col("_row").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))}).drop("_row")
