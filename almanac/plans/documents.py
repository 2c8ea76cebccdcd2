"""Jobs over the fetched programme documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.session import read_table
from almanac.sources import programme_docs
from almanac.warehouse import Warehouse


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "programme_docs")


def programme_doc_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per fetched programme document; other bodies go to a quarantine table."""
    return programme_docs.load_documents(Warehouse.fresh(spark, "programmes"), _docs(spark, tables_dir), "programmes")


def programme_doc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched bodies that are not programme documents."""
    return programme_docs.document_rejects(_docs(spark, tables_dir))


def programme_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per link of every programme document."""
    return programme_docs.programme_links(_docs(spark, tables_dir))


def programme_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per category of every programme document."""
    return programme_docs.programme_categories(_docs(spark, tables_dir))


# Statements of the same results in standard SQL over the input tables (DuckDB
# dialect); the tests compare each job with its statement.
_DOCUMENTS_SQL = """
WITH valid AS (
  SELECT doc_id, pid, fetched_at, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS doc
  FROM programme_docs
), docs AS (
  SELECT doc_id, pid, fetched_at, doc AS body,
         COALESCE(json_type(doc, '$.programme') = 'OBJECT', false) AS is_document
  FROM valid
)
"""
DOCUMENT_REJECTS_SQL = _DOCUMENTS_SQL + "SELECT doc_id, pid, fetched_at FROM docs WHERE NOT is_document"
PROGRAMME_LINKS_SQL = _DOCUMENTS_SQL + """
SELECT doc_id, CAST(i + 1 AS INTEGER) AS position,
       json_extract_string(body, '$.programme.links[' || i || '].type') AS link_type,
       json_extract_string(body, '$.programme.links[' || i || '].title') AS title,
       json_extract_string(body, '$.programme.links[' || i || '].url') AS url
FROM docs, range(CAST(COALESCE(json_array_length(body, '$.programme.links'), 0) AS BIGINT)) r(i)
WHERE is_document
"""
PROGRAMME_CATEGORIES_SQL = _DOCUMENTS_SQL + """
SELECT doc_id, CAST(i + 1 AS INTEGER) AS position,
       json_extract_string(body, '$.programme.categories[' || i || '].id') AS category_id,
       json_extract_string(body, '$.programme.categories[' || i || '].key') AS category_key,
       json_extract_string(body, '$.programme.categories[' || i || '].title') AS title,
       CAST(json_extract(body, '$.programme.categories[' || i || '].has_topic_page') AS BOOLEAN) AS has_topic_page,
       json_extract_string(body, '$.programme.categories[' || i || '].broader.category.id') AS broader_id,
       json_extract_string(body, '$.programme.categories[' || i || '].broader.category.title') AS broader_title
FROM docs, range(CAST(COALESCE(json_array_length(body, '$.programme.categories'), 0) AS BIGINT)) r(i)
WHERE is_document
"""
FLAT_DOCUMENTS_SQL = _DOCUMENTS_SQL + """
SELECT doc_id, pid,
  json_extract_string(body, '$.programme.pid') AS programme_pid,
  json_extract_string(body, '$.programme.type') AS programme_type,
  json_extract_string(body, '$.programme.title') AS title,
  json_extract_string(body, '$.programme.short_synopsis') AS short_synopsis,
  json_extract_string(body, '$.programme.image.pid') AS image_pid,
  json_extract_string(body, '$.programme.display_title.title') AS display_title,
  json_extract_string(body, '$.programme.display_title.subtitle') AS display_subtitle,
  json_extract_string(body, '$.programme.ownership.service.id') AS service_id,
  json_extract_string(body, '$.programme.ownership.service.title') AS service_title,
  CAST(strptime(json_extract_string(body, '$.programme.first_broadcast_date'), '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP)
    AS first_broadcast_at,
  CASE WHEN json_type(body, '$.programme.aggregated_episode_count') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(body, '$.programme.aggregated_episode_count') AS BIGINT) END AS episode_count,
  CAST(json_array_length(body, '$.programme.links') AS INTEGER) AS link_count,
  CAST(json_array_length(body, '$.programme.categories') AS INTEGER) AS category_count
FROM docs WHERE is_document
"""
