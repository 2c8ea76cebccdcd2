"""Relations in a remote database, read and written through JDBC.

Reads push the extract's equality filters into the remote query (they show as
``PushedFilters`` in the plan) and can be split into parallel range reads on a
numeric column. Writes create the remote table with declared column types and fill
it with batched inserts from every partition. Connection details are arguments; the
JDBC driver must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.profiling import DEFAULT_TEXT_WIDTH, column_kind


def read_relation(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """A remote table or ``(subquery) alias`` as a DataFrame. With a partition column
    and bounds, ``num_partitions`` range queries read it in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def read_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The result of a query run by the remote database, as a DataFrame. Limits and
    filters written into ``sql`` run remotely; Spark does not push a ``limit`` applied
    afterwards into a JDBC read."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def extract_day(
    spark: SparkSession,
    url: str,
    table: str,
    day: str,
    destination: str,
    properties: dict[str, str] | None = None,
    **partitioning,
) -> DataFrame:
    """Every remote row of one day and destination, all columns, duplicates kept. The
    two equalities are pushed into the remote query, so only matching rows travel."""
    relation = read_relation(spark, url, table, properties, **partitioning)
    return relation.where((F.col("dt") == F.lit(day)) & (F.col("destination") == F.lit(destination)))


def remote_column_types(df: DataFrame, text_width: int = DEFAULT_TEXT_WIDTH) -> str:
    """Declared remote types for ``df``'s columns: text ``VARCHAR(width)``, timestamps
    ``TIMESTAMP``; other types keep Spark's mapping."""
    declared = []
    for f in df.schema.fields:
        kind = column_kind(f.dataType)
        if kind == "text":
            declared.append(f"{f.name} VARCHAR({text_width})")
        elif kind == "timestamp":
            declared.append(f"{f.name} TIMESTAMP")
    return ", ".join(declared)


def write_relation(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    text_width: int = DEFAULT_TEXT_WIDTH,
    batch_size: int = 10000,
) -> None:
    """Create (replacing) a typed remote table and fill it with every row of ``df``."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("createTableColumnTypes", remote_column_types(df, text_width))
        .option("batchsize", batch_size)
        .mode("overwrite")
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_and_read_back(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    text_width: int = DEFAULT_TEXT_WIDTH,
) -> DataFrame:
    """Write ``df`` to a typed remote table and return the table as read back, cast to
    ``df``'s schema."""
    write_relation(df, url, table, properties, text_width)
    back = read_relation(spark, url, table, properties)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
