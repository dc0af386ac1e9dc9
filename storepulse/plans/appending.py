"""Appending a batch to live tables so that repeating the run adds nothing.

The new ids of a batch are recorded beside the tables before any row is
stored.  A repeated run finds them there, gives every row its former id and
appends only rows whose id the table lacks, also after a stop between two
writes.  Runs into the same tables must follow one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.changes import assign_ids, max_key
from storepulse.sources.sinks import append_rows, read_or_empty
from storepulse.sources.tables import table_path


class LiveTables:
    """The tables under ``folder`` that runs append to."""

    def __init__(self, folder: str):
        self.folder = folder

    def numbered(self, rows: DataFrame, table: str, id_column: str, key: list[str],
                 order_by: list[str], stored: DataFrame) -> DataFrame:
        """``rows`` with ids for ``table``, the same ones whenever ``key`` comes again.

        New rows are numbered in ``order_by`` order after the largest id of
        ``stored``, of the live table and of earlier runs.
        """
        spark, record = rows.sparkSession, f"{self.folder}/_ids/{table}"
        schema = rows.select(*key, F.lit(0).cast("bigint").alias(id_column)).schema
        known = read_or_empty(spark, record, schema)
        live = read_or_empty(spark, table_path(self.folder, table), stored.schema)
        last = max(max_key(df, id_column) for df in (known, live, stored))
        fresh = rows.select(*dict.fromkeys(key + order_by)).join(known, key, "left_anti")
        append_rows(assign_ids(fresh, order_by, last, id_column).select(*key, id_column), record)
        return rows.join(read_or_empty(spark, record, schema), key)

    def append(self, rows: DataFrame, table: str, id_column: str) -> None:
        """Append the ``rows`` whose id ``table`` does not hold yet."""
        path = table_path(self.folder, table)
        first = rows.agg(F.min(id_column)).first()[0]
        present = read_or_empty(rows.sparkSession, path, rows.schema).select(id_column)
        if first is not None:  # skips the files of earlier batches
            present = present.where(F.col(id_column) >= first)
        append_rows(rows.join(present, id_column, "left_anti").select(*rows.columns), path)
