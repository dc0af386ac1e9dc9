"""Reading the shop tables with their declared schemas.

Tables are stored as Parquet under one root folder, one ``<name>.parquet`` file
or directory per table.  Nothing is inferred: every read passes the declared
schema, so money stays an exact decimal and timestamps stay instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampType

from storepulse import schemas
from storepulse.sources.sinks import materialize, write_table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


NO_TEXT = "\x00"  # stands for a CSV field without text or quotes, so that "" stays an empty text
INSTANT = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:?\d\d)?)?$"
BROKEN = "_broken_record"


def read_csv_texts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every record of CSV files with a header, its fields as text in ``schema``'s columns.

    Fields may hold commas, doubled quotes, line breaks and outer spaces.  A field
    without text is null, quotes without text are an empty text.  A record with
    too few or too many fields has its whole text in the column BROKEN.  Each file
    is read by one task, as only reading from its start tells where records end.
    """
    texts = StructType([StructField(f.name, StringType()) for f in schema] + [StructField(BROKEN, StringType())])
    return spark.read.schema(texts).csv(
        path, header=True, multiLine=True, quote='"', escape='"', nullValue=NO_TEXT, mode="PERMISSIVE",
        columnNameOfCorruptRecord=BROKEN, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def value_of(field: StructField) -> Column:
    """The text column ``field`` as its declared type; null where it does not fit."""
    return F.col(f"`{field.name}`").try_cast(field.dataType)


def fits(field: StructField) -> Column:
    """Whether the text column ``field`` is null or exactly a value of its declared type."""
    text, value = F.col(f"`{field.name}`"), value_of(field)
    exact = value.isNotNull()
    if isinstance(field.dataType, DecimalType):  # a cast alone would round
        exact &= text.try_cast(DecimalType(38, 18)) == value
    elif isinstance(field.dataType, TimestampType):  # a cast alone would take a year for a time
        exact &= text.rlike(INSTANT)
    return text.isNull() | F.coalesce(exact, F.lit(False))


def load_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Bulk-load exported files of ``table`` into its declared schema.

    ``fmt`` is ``parquet``, ``json`` or ``csv``.  The schema is always given, so
    decimals are parsed as decimals (never through floating point) and
    timestamps with offsets become UTC instants.  Rows are returned as they
    are: copies, nulls and off-domain values are kept for the checks to judge.
    A JSON or CSV value that is not of its column's type fails the job with the
    value in the message, whichever columns are used later, as does a record
    that cannot be split into columns.
    """
    schema = schemas.TABLES[table]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        texts = read_csv_texts(spark, path, schema)
        failure = F.when(F.col(BROKEN).isNotNull(), F.concat(F.lit("record is not complete: "), BROKEN))
    elif fmt == "json":
        texts = spark.read.schema(StructType([StructField(f.name, StringType()) for f in schema])).option(
            "mode", "FAILFAST").json(path)
        failure = F.lit(None).cast("string")
    else:
        raise ValueError(f"unsupported format: {fmt}")
    failure = F.coalesce(failure, *(
        F.when(~fits(f), F.concat(F.lit(f"{f.name} is not {f.dataType.simpleString()}: "), F.col(f"`{f.name}`")))
        for f in schema))
    # a filter is evaluated for every row, even if no column of it is read
    return texts.where(F.when(failure.isNull(), True).otherwise(F.raise_error(failure).cast("boolean"))).select(
        *(value_of(f).alias(f.name) for f in schema))


def load_csv_records(spark: SparkSession, path: str, table: str, out: str) -> DataFrame:
    """Load every record of CSV exports of ``table``, also those that do not parse.

    Writes the typed rows to ``out``/accepted, and to ``out``/rejected the others
    with the texts of all fields and ``rejected_column``, the first that is not of
    its declared type (null where the record cannot be split into columns).
    Returns one row per record: accepted, rejected_column and the typed columns, of
    which a rejected record keeps the key alone.
    """
    schema = schemas.TABLES[table]
    key = schemas.PRIMARY_KEYS[table]
    wrong = F.when(F.col(BROKEN).isNull(), F.coalesce(*(F.when(~fits(f), F.lit(f.name)) for f in schema)))
    records = materialize(read_csv_texts(spark, path, schema).withColumn("rejected_column", wrong), f"{out}/records")
    accepted = F.col("rejected_column").isNull() & F.col(BROKEN).isNull()
    typed = [value_of(f).alias(f.name) for f in schema]
    write_table(records.where(accepted).select(*typed), f"{out}/accepted")
    write_table(records.where(~accepted), f"{out}/rejected")
    return records.select(
        accepted.alias("accepted"), "rejected_column",
        *(F.when(accepted | F.lit(f.name == key), value_of(f)).alias(f.name) for f in schema))


class ShopTables:
    """Lazy access to the shop tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
