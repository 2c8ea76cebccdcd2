"""Write pages to web archives in a shared folder and read archives back, many at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from uuid import uuid4

import pandas as pd
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.warc import ArchiveWriter, Record, read_records
from almanac.session import new_run_dir, read_table

#: An archive is closed once it has so many bytes.
ARCHIVE_BYTES = 64 << 20
#: Shorter payloads are written each time, without looking for earlier copies.
LEAST_REVISIT_BYTES = 0
#: The dictionary, and the pages that it is fitted on: at most so many, from each at most so much.
DICTIONARY_BYTES, SAMPLE_PAGES, SAMPLE_CHARACTERS = 1 << 16, 500, 1 << 14
#: Records handed from the reader to Spark at once.
_RECORDS_AT_ONCE = 256
_PAGE_ID = "urn:page:"


def page_dictionary(pages: DataFrame) -> bytes | None:
    """A Zstandard dictionary for archives of pages like these; null if there are too few. It only
    changes how small archives get."""
    drawn = pages.where("html <> ''").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    ids = [r["page_id"] for r in drawn.collect()]
    sample = pages.where(F.col("page_id").isin(ids)).select(F.left("html", F.lit(SAMPLE_CHARACTERS)).alias("html")).limit(SAMPLE_PAGES)
    texts = [r["html"].encode() for r in sample.collect() if r["html"]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too short pages to learn from
        return None


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write each row of ``pages`` (page_id, url, html) as a record to new archives in ``folder``,
    which all executors can reach, and return their paths (path).

    Of pages whose html is equal and has ``least_revisit_bytes`` or more, the one with the smallest
    page_id is a response and the others revisit it; so are repeated rows of one page_id responses
    all. Null html counts as empty, and a page without a page_id is never what others
    revisit. A task that is repeated writes new files; only those of its last run are returned."""
    dictionary = page_dictionary(pages)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    served = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"), F.sha2(payload, 256).alias("_key"))
    copied = served.where(F.length("payload") >= least_revisit_bytes).groupBy("_key").agg(F.min("page_id").alias("first"), F.count("*").alias("_n"))
    # As a table, copied payloads have a known size, so pages are only shuffled if these are many.
    copied.where("_n > 1").select("_key", "first").write.parquet(f"{folder}/copied")
    firsts = pages.sparkSession.read.parquet(f"{folder}/copied")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for row in rows:
            path = f"{top}/{uuid4().hex}.warc.zst"
            with store.open_output_stream(path) as file:
                archive = ArchiveWriter(file, dictionary)
                while row:
                    page_id, url, html, same_as = row
                    archive.page(_PAGE_ID + page_id, url, html, same_as and _PAGE_ID + same_as)
                    row = next(rows, None) if archive.written < ARCHIVE_BYTES else None
            yield pd.DataFrame({"path": [f"{folder}/{path.rpartition('/')[2]}"]})

    others = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).cast("string")
    joined = served.join(firsts, "_key", "left").select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "payload", others.alias("same_as"))
    return joined.mapInPandas(write, "path string").checkpoint()


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records of all archives in ``paths`` (path), each archive as a stream.

    Returns path and the fields of `warc.Record`, the payload null unless ``payloads``. Records
    that break the format have a problem and stay in the result."""
    names = ["path", *Record._fields]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            store, name = FileSystem.from_uri(path)
            with store.open_input_stream(name) as file:
                records = (r if payloads else r._replace(payload=None) for r in read_records(file))
                while rows := [(path, *r) for r in islice(records, _RECORDS_AT_ONCE)]:
                    yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    fields = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"
    spread = paths.repartition(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.select("path").mapInPandas(read, f"path string, {fields}")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and say how each is kept there, as read back from them."""
    pages = read_table(spark, tables_dir, "pages")
    records = read_archives(write_archives(pages, new_run_dir(spark, "archives")), payloads=False)
    page_id = lambda name: F.expr(f"try_cast(substring({name}, {len(_PAGE_ID) + 1}) as bigint)")
    return records.select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to"), "problem"
    )
