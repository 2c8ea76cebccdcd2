"""Nested programme documents fetched as JSON text.

Each body is parsed where it lies, with ``from_json``: first to check that it is one
JSON object, with nothing after it, holding a ``programme`` object, then the programme
itself against a declared nested schema. A field of the wrong type becomes null on its own
(Spark's partial results) instead of spoiling the document, and so does an element of its
links and categories, which are parsed one by one. Unknown fields are ignored, and JSON
escapes are decoded. Bodies that are not documents (truncated text, HTML, other
JSON) are quarantined with their ids. Links and categories are flattened with
``posexplode`` so each element keeps its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.warehouse import Warehouse

_CATEGORY_FIELDS = "type string, id string, key string, title string, has_topic_page boolean"
LINK_SCHEMA = "type string, title string, url string"
CATEGORY_SCHEMA = f"{_CATEGORY_FIELDS}, narrower array<string>, broader struct<category: struct<{_CATEGORY_FIELDS}>>"
PROGRAMME_SCHEMA = (
    "type string, pid string, image struct<pid: string>, title string, short_synopsis string, "
    "medium_synopsis string, first_broadcast_date string, "
    "display_title struct<title: string, subtitle: string>, aggregated_episode_count bigint, "
    "ownership struct<service: struct<type: string, id: string, key: string, title: string>>, "
    "links array<string>, supporting_content_items array<string>, categories array<string>"
)
# Plain JSON only: no single quotes, no NaN or Infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _envelope(body: Column) -> Column:
    """The body's ``programme`` member as text and as an object. The body is read as the
    first of two list elements: text after its end would break the list or change its length."""
    listed = F.concat(F.lit("["), body, F.lit(",{}]"))
    return F.struct(
        F.from_json(listed, "array<struct<programme: string>>", _STRICT).alias("texts"),
        F.from_json(listed, "array<struct<programme: map<string, string>>>", _STRICT).alias("objects"),
    )


def _programme_text(envelope: Column) -> Column:
    """The ``programme`` object as JSON text; null if the body isn't one JSON object that
    holds one."""
    holds_object = (F.size(envelope["texts"]) == 2) & F.get(envelope["objects"], 0)["programme"].isNotNull()
    return F.when(holds_object, F.get(envelope["texts"], 0)["programme"])


def utc_instant(iso_text: Column) -> Column:
    """An ISO-8601 instant with offset (``...Z`` or ``+01:00``) as UTC wall time without a
    zone, independent of the session time zone."""
    instant = F.try_to_timestamp(iso_text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """All input columns plus ``is_document`` and the parsed struct ``programme``.

    The envelope comes out of a one-element generator: filters on it then cannot be
    pushed back onto the raw body, where each condition would parse the body again
    (``from_json`` runs without code generation, so repeated calls are not shared)."""
    parsed = docs.select(*docs.columns, F.explode(F.array(_envelope(F.col(body)))).alias("_env"))
    text = _programme_text(F.col("_env"))
    programme = F.from_json(text, PROGRAMME_SCHEMA)
    return parsed.select(*docs.columns, text.isNotNull().alias("is_document"), programme.alias("programme"))


def document_rejects(docs: DataFrame) -> DataFrame:
    """doc_id, pid, fetched_at of bodies that are not programme documents."""
    return parse_documents(docs).where(~F.col("is_document")).select("doc_id", "pid", "fetched_at")


def _length(c: Column) -> Column:
    return F.when(c.isNotNull(), F.size(c))


def _flat_fields() -> list[Column]:
    p = F.col("programme")
    return [
        F.col("doc_id"),
        F.col("pid"),
        p["pid"].alias("programme_pid"),
        p["type"].alias("programme_type"),
        p["title"].alias("title"),
        p["short_synopsis"].alias("short_synopsis"),
        p["image"]["pid"].alias("image_pid"),
        p["display_title"]["title"].alias("display_title"),
        p["display_title"]["subtitle"].alias("display_subtitle"),
        p["ownership"]["service"]["id"].alias("service_id"),
        p["ownership"]["service"]["title"].alias("service_title"),
        utc_instant(p["first_broadcast_date"]).alias("first_broadcast_at"),
        p["aggregated_episode_count"].alias("episode_count"),
        _length(p["links"]).alias("link_count"),
        _length(p["categories"]).alias("category_count"),
    ]


def flat_documents(docs: DataFrame) -> DataFrame:
    """One flat row per programme document."""
    return parse_documents(docs).where(F.col("is_document")).select(*_flat_fields())


def load_documents(warehouse: Warehouse, docs: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with the flat documents and ``<table>_quarantine`` with the doc_id, pid,
    fetched_at and body of what isn't one. Every body is parsed once for both tables. Returns the flat documents."""
    flat = _flat_fields()
    parsed = parse_documents(docs).select(*flat, "fetched_at", F.when(~F.col("is_document"), F.col("body")).alias("body"), "is_document")
    version = warehouse.add_version(parsed, table, by="is_document")
    warehouse.switch(f"{table}_quarantine", f"SELECT doc_id, pid, fetched_at, body FROM {version} WHERE NOT is_document")
    warehouse.switch(table, f"SELECT * EXCEPT (fetched_at, body, is_document) FROM {version} WHERE is_document")
    return warehouse.read(table)


def programme_links(docs: DataFrame) -> DataFrame:
    """One row per link: doc_id, position from 1, link_type, title, url."""
    return (
        parse_documents(docs)
        .where(F.col("is_document"))
        .select("doc_id", F.posexplode("programme.links").alias("pos", "text"))
        .withColumn("link", F.from_json("text", LINK_SCHEMA))
        .select(
            "doc_id",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("link.type").alias("link_type"),
            F.col("link.title").alias("title"),
            F.col("link.url").alias("url"),
        )
    )


def programme_categories(docs: DataFrame) -> DataFrame:
    """One row per category with its broader category."""
    return (
        parse_documents(docs)
        .where(F.col("is_document"))
        .select("doc_id", F.posexplode("programme.categories").alias("pos", "text"))
        .withColumn("c", F.from_json("text", CATEGORY_SCHEMA))
        .select(
            "doc_id",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("c.id").alias("category_id"),
            F.col("c.key").alias("category_key"),
            F.col("c.title").alias("title"),
            F.col("c.has_topic_page").alias("has_topic_page"),
            F.col("c.broader.category.id").alias("broader_id"),
            F.col("c.broader.category.title").alias("broader_title"),
        )
    )
