"""Table writes: replace swaps rows and schema, create-if-absent leaves an existing
table alone, appends go by position and keep duplicates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from almanac.warehouse import Warehouse, checked_identifier


def test_replace_changes_rows_and_schema(spark):
    wh = Warehouse.fresh(spark, "warehouse-test")
    wh.replace(spark.createDataFrame([(1, "a"), (2, "b")], "id int, note string"), "t_latest")
    wh.replace(spark.createDataFrame([(1.5,)], "share double"), "t_latest")
    table = wh.read("t_latest")
    assert table.columns == ["share"] and table.count() == 1


def test_many_replacements_in_turn_share_few_files(spark):
    wh = Warehouse.fresh(spark, "warehouse-test")
    rows = spark.range(60).select("id", F.col("id").cast("string").alias("_key"))
    wh.replace_in_turn([rows], "t_latest", "_key", [(i, 0) for i in range(60)], ["id"])
    assert [r.id for r in wh.read("t_latest").collect()] == [59]
    assert len(spark.read.parquet(f"{wh.location}/*_version").inputFiles()) < 10


def test_create_if_absent_leaves_existing_table(spark):
    wh = Warehouse.fresh(spark, "warehouse-test")
    assert wh.create_if_absent("t", [("id", "INT"), ("note", "VARCHAR(400)")])
    wh.append_positional(spark.createDataFrame([(1, "a")], "id int, note string"), "t")
    assert not wh.create_if_absent("t", [("other", "DATE")])
    assert wh.column_types("t") == [("id", "int"), ("note", "varchar(400)")]
    assert wh.read("t").count() == 1


def test_append_goes_by_position_and_keeps_duplicates(spark):
    wh = Warehouse.fresh(spark, "warehouse-test")
    wh.create_with_ddl_if_absent("t", "id INT, note STRING")
    renamed = spark.createDataFrame([(7, "x"), (7, "x")], "whatever int, named string")
    wh.append_positional(renamed, "t")
    wh.append_positional(renamed, "t")
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(7, "x")] * 4


def test_table_names_must_be_plain(spark):
    # Made-up hostile table name for the test.
    with pytest.raises(ValueError):
        checked_identifier("t; DROP TABLE x")
    assert checked_identifier("Player_Day") == "player_day"
