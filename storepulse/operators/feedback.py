"""Feedback-specific reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTENT_COLUMNS = ["customer_id", "product_id", "feedback_type", "rating", "feedback_text",
                   "feedback_date"]


def content_key(df: DataFrame) -> F.Column:
    """SHA-256 of the content columns; NULLs are encoded so NULL equals NULL,
    and timestamps keep their microseconds."""
    content = F.struct(
        F.col("customer_id"), F.col("product_id"), F.col("feedback_type"), F.col("rating"),
        F.col("feedback_text"), F.unix_micros("feedback_date").alias("feedback_date"))
    return F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256)


def duplicate_feedback(feedback: DataFrame) -> DataFrame:
    """Rows repeating an earlier row's content, each with the original's id.

    Feedback is keyed by a digest of its content, so long texts are never
    shuffled for grouping.  The original of each group (smallest id) comes
    from a partial aggregate, and groups of one are dropped before the rows
    meet their group again; a group holding many rows is one row on the
    aggregated side, and adaptive execution splits its rows on the other.
    """
    keyed = feedback.select("feedback_id", content_key(feedback).alias("_content"))
    groups = (keyed.groupBy("_content")
              .agg(F.min("feedback_id").alias("original_feedback_id"),
                   F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1)
              .drop("_n"))
    return (keyed.join(groups, "_content", "inner")
            .filter(F.col("feedback_id") != F.col("original_feedback_id"))
            .select("feedback_id", "original_feedback_id"))
