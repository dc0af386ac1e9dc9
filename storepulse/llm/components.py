"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.sources.sinks import materialize, new_run_dir


def _unfinished(edges: DataFrame) -> bool:
    """Whether some node hangs below two others, or below one that hangs itself."""
    ends = edges.select("high", F.lit(1).alias("hangs")).unionAll(
        edges.select("low", F.lit(0)).distinct())
    ends = ends.groupBy("high").agg(F.sum("hangs").alias("above"), F.count("*").alias("ends"))
    return not ends.where("above > 0 AND ends > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node's ``component``, the smallest node it can reach.

    ``links`` has two columns of numeric ids, in any direction and with repeats;
    the result has one row per node, columns ``node`` and ``component``.  Each
    turn hangs the neighbours of every node below its smallest neighbour (the
    large-star and small-star steps of Kiveris et al.), so chains shorten to
    stars within a few turns.  Hubs are reduced before the shuffle.
    """
    a, b = links.columns
    path = new_run_dir(links.sparkSession, "components")
    edges = materialize(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), f"{path}/0")
    turn = 0
    while True:
        turn += 1
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("least"))
        large = both.join(smallest, "high").where("low > high").select(
            F.col("low").alias("high"), F.least("least", "high").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        edges = materialize(large.join(smallest, "high").select(F.explode(F.array(
            F.struct("high", F.col("least").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("edge"))
            .select("edge.*").where("high != low").distinct(), f"{path}/{turn}")
        if not _unfinished(edges):
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
