"""Tables in a warehouse database: latest-batch tables, append-only tables and load logs.

A ``Warehouse`` is a Spark database with an explicit location in a shared folder.
A latest table is replaced whole (rows and schema): its rows are written to a new version, and its
name, a view, is then switched to that version in one step of the catalog, so readers find
the old table or the new one and never none. Other tables are created once from a definition
and then only appended to, by column position; the load log is an append-only table with a
fixed five-column schema.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.profiling import spark_ddl
from almanac.session import new_run_dir

LOAD_LOG_DDL = "job STRING, updated_by STRING, updated_date DATE, started TIMESTAMP_NTZ, finished TIMESTAMP_NTZ"
EXTRACT_TABLE_DDL = "dt STRING, visit_id BIGINT, date_name STRING"
#: Ends the names of tables that hold one version of a latest table.
VERSION = "_version"
_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def for_each_table(write: Callable[[str], object], tables: Iterable[str], parallelism: int = 8) -> list:
    """Run ``write`` for every table. Writes to different tables are independent, so
    they are submitted from a thread pool and Spark runs their jobs side by side
    instead of one table after another; the first failure is raised."""
    names = list(tables)
    if len(names) <= 1:
        return [write(n) for n in names]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(names))) as pool:
        return list(pool.map(write, names))


@contextmanager
def stage_partitioned(df: DataFrame, column: str, label: str = "stage") -> Iterator[DataFrame]:
    """Write ``df`` once to a new folder in the shared work folder, partitioned by
    ``column``, and yield it read back with its own schema. Later reads of one value
    of ``column`` prune to that value's partition, so writing several tables from one
    input scans the input once instead of once per table. The folder, made here, is
    removed when the block ends; nothing read from it may outlive the block."""
    spark = df.sparkSession
    folder = new_run_dir(spark, label)
    df.write.partitionBy(column).parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder).select(*df.columns)
    finally:
        remove_own_folder(spark, folder)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder this library made in the same run."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def checked_identifier(name: str) -> str:
    """A plain table or database name, lower-cased; anything else is refused."""
    if not _IDENTIFIER.match(name or ""):
        raise ValueError(f"not a plain table name: {name!r}")
    return name.lower()


def text_literal(value: str) -> str:
    """``value`` as a SQL text literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A database of tables rooted at ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None, create: bool = True):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = checked_identifier(database or f"almanac_{uuid.uuid4().hex[:12]}")
        self._versions: dict[str, list[list[str]]] = {}  # those made here, by latest table and replacement
        if create:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {text_literal(self.location)}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> Warehouse:
        """A new empty warehouse in a new folder under the shared work folder."""
        return cls(spark, new_run_dir(spark, label))

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{checked_identifier(table)}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{checked_identifier(table)}")

    def read(self, table: str) -> DataFrame:
        """The table as it is now; cached file listings are refreshed first, since
        another session (a streaming micro-batch, another job) may have written it."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def in_session(self, spark: SparkSession) -> Warehouse:
        """The same warehouse used from another session, such as a micro-batch's."""
        same = Warehouse(spark, self.location, self.database, create=False)
        same._versions = self._versions
        return same

    def replace(self, df: DataFrame, table: str) -> None:
        """Give ``table`` ``df``'s rows and schema. A stop before the switch leaves the old ones."""
        version = self.add_version(df, table)
        self.switch(table, f"SELECT * FROM {version}")
        self._drop_old_versions(table, [version])

    def replace_in_turn(
        self, frames: Iterable[DataFrame], table: str, key: str, turns: Iterable[tuple[object, int]], columns: Iterable[str]
    ) -> None:
        """Replace ``table`` once for each of ``turns``, (value, frame) pairs: with ``columns`` of the
        rows of that frame (counted from 0) that have the value in the text column ``key``. Each
        frame is written once, sorted by ``key`` so that readers skip most other rows, and not in a
        file for each value, as there can be very many; each replacement is a switch."""
        sorted_frames = (df.hint("rebalance", key).sortWithinPartitions(key) for df in frames)
        versions, shown = [self.add_version(df, table) for df in sorted_frames], ", ".join(f"`{c}`" for c in columns)
        for value, frame in turns:
            self.switch(table, f"SELECT {shown} FROM {versions[frame]} WHERE `{key}` = {text_literal(str(value))}")
        self._drop_old_versions(table, versions)

    def add_version(self, df: DataFrame, table: str, by: str | None = None) -> str:
        """Write ``df`` as a version of ``table``, in a folder for each value of the column ``by``
        if given, and return the version's name. No reader sees it before `switch`."""
        version = self.name(f"{table}_{uuid.uuid4().hex[:8]}{VERSION}")
        writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
        writer.format("parquet").saveAsTable(version)
        return version

    def switch(self, table: str, query: str) -> None:
        """Make the view ``table`` show ``query``."""
        how = "ALTER" if self.exists(table) else "CREATE"
        self.spark.sql(f"{how} VIEW {self.name(table)} AS {query}")

    def _drop_old_versions(self, table: str, current: list[str]) -> None:
        """Drop what was replaced through this object before the last time, so that readers of the
        table before the current one can finish. Versions of other runs are never dropped."""
        made = self._versions.setdefault(self.name(table), [])
        made.append(current)
        while len(made) > 2:
            for version in made.pop(0):
                self.spark.sql(f"DROP TABLE IF EXISTS {version}")

    def create_if_absent(self, table: str, columns: list[tuple[str, str]]) -> bool:
        """Create an empty table from ``(name, warehouse type)`` pairs unless it exists.
        Returns whether it was created; an existing table is never altered."""
        if self.exists(table):
            return False
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({spark_ddl(columns)}) USING parquet")
        return True

    def create_with_ddl_if_absent(self, table: str, ddl: str) -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl}) USING parquet")

    def append_positional(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to an existing table by column position, duplicates kept."""
        df.write.insertInto(self.name(table))

    def column_types(self, table: str) -> list[tuple[str, str]]:
        """(name, Spark type) of a table's columns; ``varchar(n)`` columns report their
        declared width rather than the ``string`` they are read as."""
        out = []
        for f in self.read(table).schema.fields:
            declared = f.metadata.get("__CHAR_VARCHAR_TYPE_STRING")
            out.append((f.name, declared or f.dataType.simpleString()))
        return out

    def append_load_log(
        self,
        table: str,
        entries: DataFrame,
    ) -> None:
        """Append load-log rows (job, updated_by, updated_date, started, finished),
        creating the log with its five columns if absent."""
        self.create_with_ddl_if_absent(table, LOAD_LOG_DDL)
        entries.select("job", "updated_by", "updated_date", "started", "finished").write.insertInto(self.name(table))


def load_log_entry(
    spark: SparkSession,
    job: str,
    updated_by: str,
    started: dt.datetime,
    finished: dt.datetime,
    updated_date: dt.date | None = None,
) -> DataFrame:
    """One load-log row; ``updated_date`` defaults to the day the load finished."""
    day = updated_date or finished.date()
    return spark.createDataFrame([(job, updated_by, day, started, finished)], LOAD_LOG_DDL)


def load_log_rows(df: DataFrame, job: str, updated_by: str, started: dt.datetime, finished: dt.datetime, *more: Column) -> DataFrame:
    """One load-log row per row of ``df`` (for example per published batch), with ``more`` columns."""
    return df.select(
        F.lit(job).alias("job"),
        F.lit(updated_by).alias("updated_by"),
        F.lit(finished.date()).alias("updated_date"),
        F.lit(started.isoformat(sep=" ")).cast("timestamp_ntz").alias("started"),
        F.lit(finished.isoformat(sep=" ")).cast("timestamp_ntz").alias("finished"),
        *more,
    )
