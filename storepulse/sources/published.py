"""Tables that readers use under one fixed name while jobs replace them.

A published table is a catalog view over one written version of it.  A new
version is written completely first; then one catalog statement points the name
to it, so readers see the old or the new version and never a mix.  A run that
fails before leaves the name where it was.  Share the catalog (for example a
Hive metastore) to share the names between sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.sources import sinks


def live_name(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def point_to(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Make ``path`` (Parquet) the one current version of a published table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{sinks.work_root(spark)}/published/{database}'")
    spark.sql(f"CREATE OR REPLACE VIEW {live_name(database, table)} AS SELECT * FROM parquet.`{path}`")


def read_published(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The version that is current now; later replacements do not change this DataFrame."""
    return spark.table(live_name(database, table))


def is_published(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(live_name(database, table))


def publish(tables: dict[str, DataFrame], database: str) -> dict[str, DataFrame]:
    """Write a new version of every table, then switch their names to it.

    No name moves before all versions are complete.  The tables may be computed
    from the versions that they replace.  Returns them as their readers see them.
    """
    spark = next(iter(tables.values())).sparkSession
    path = sinks.new_run_dir(spark, "published")
    for table, rows in tables.items():
        sinks.write_table(rows, f"{path}/{table}")
    for table in tables:
        point_to(spark, database, table, f"{path}/{table}")
    return {table: read_published(spark, database, table) for table in tables}
