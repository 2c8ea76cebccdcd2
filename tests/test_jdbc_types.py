"""Declared remote column types for JDBC writes (no database needed)."""

from __future__ import annotations

from almanac.sources import jdbc
from tests.conftest import tables_dir


def test_visits_declares_text_width_and_timestamps(spark):
    visits = spark.read.parquet(f"{tables_dir('sf0.001')}/visits.parquet")
    declared = jdbc.remote_column_types(visits, 2000)
    parts = dict(p.rsplit(" ", 1) for p in declared.split(", "))
    assert parts["dt"] == "VARCHAR(2000)" and parts["result"] == "VARCHAR(2000)"
    assert parts["event_ts"] == "TIMESTAMP" and parts["received_ts"] == "TIMESTAMP"
    # Numbers keep Spark's own mapping, so they are not declared.
    assert "event_key" not in parts and "playback_seconds" not in parts
