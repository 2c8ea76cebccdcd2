"""Type inference, profiling and conversion on small frames built here."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from almanac.operators import profiling

NAN = float("nan")
INF = float("inf")


def _types(spark, rows, ddl):
    df = spark.createDataFrame(rows, ddl)
    return {p["column_name"]: p for p in profiling.Profile(df).collect_types()}


@pytest.mark.parametrize(
    "values,has_nulls,all_whole,sql_type",
    [
        ([1.0, -2.0], False, True, "INT"),
        ([1.0, 1.23455, None], True, False, "DECIMAL(18, 4)"),
        ([1.0, NAN], True, True, "INT"),
        ([None, None], True, True, "INT"),
        ([], False, True, "INT"),
        ([3000000000.0], False, True, "BIGINT"),
        ([-2147483648.0, 2147483647.0], False, True, "INT"),
        ([INF], False, False, "DECIMAL(18, 4)"),
    ],
)
def test_number_inference(spark, values, has_nulls, all_whole, sql_type):
    p = _types(spark, [(v,) for v in values], "x double")["x"]
    assert (p["has_nulls"], p["all_whole"], p["sql_type"]) == (has_nulls, all_whole, sql_type)


def test_other_types(spark):
    rows = [("1", dt.date(2021, 4, 27), True, 7, 9, dt.datetime(2021, 4, 27, 10, 0))]
    types = _types(spark, rows, "s string, d date, b boolean, i int, l bigint, t timestamp_ntz")
    assert {k: v["sql_type"] for k, v in types.items()} == {
        "s": "VARCHAR(400)", "d": "DATE", "b": "BOOLEAN", "i": "INT", "l": "INT", "t": "TIMESTAMP",
    }
    assert not types["s"]["all_whole"] and not types["d"]["all_whole"]


def test_wide_integers_are_typed_by_value(spark):
    assert _types(spark, [(2**31,), (None,)], "l bigint")["l"]["sql_type"] == "BIGINT"
    assert _types(spark, [(None,)], "l bigint")["l"]["sql_type"] == "INT"
    df = spark.createDataFrame([(2**63 - 1,), (-(2**63),)], "l bigint")
    assert {r.l for r in profiling.conform_to_schema(df).collect()} == {2**63 - 1, -(2**63)}
    assert profiling.table_definition(df.where("l = 0")).first().definition == "l BIGINT"


def test_text_nulls_are_only_nulls(spark):
    types = _types(spark, [("NA",), ("",), ("1",)], "s string")
    assert types["s"]["has_nulls"] is False


def test_nested_columns_are_refused(spark):
    df = spark.createDataFrame([([1],)], "a array<int>")
    with pytest.raises(ValueError, match="nested"):
        profiling.Profile(df)


def test_profile_independent_of_partitioning(spark):
    rows = [(float(i % 5), f"t{i}", None if i % 3 else 1.5) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b string, c double")
    one = profiling.profile_columns(df.coalesce(1)).collect()
    many = profiling.profile_columns(df.repartition(7)).collect()
    assert sorted(one) == sorted(many)


def test_grouped_profile_with_condition_keeps_empty_groups(spark):
    df = spark.createDataFrame(
        [("a", "x", 1.5), ("a", "y", 2.0), ("b", "y", 3.0)], "g string, kind string, v double"
    )
    wide = profiling.Profile(df, ["v"], by=["g"], where=F.col("kind") == "x").wide()
    got = {r.g: (r.row_count, r._c0.sql_type) for r in wide.collect()}
    assert got == {"a": (1, "DECIMAL(18, 4)"), "b": (0, "INT")}


def test_conform_rounds_and_nulls_nan(spark):
    df = spark.createDataFrame([(1.23455, 2.0, "ok"), (NAN, 3.0, ""), (-0.00005, None, None)], "a double, b double, s string")
    out = profiling.conform_to_schema(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["decimal(18,4)", "int", "string"]
    rows = out.collect()
    assert rows[0].a == decimal.Decimal("1.2346")
    assert rows[1].a is None and rows[1].b == 3
    assert rows[2].a == decimal.Decimal("-0.0001")


def test_conform_fails_on_long_text_naming_column(spark):
    df = spark.createDataFrame([("é" * 201,)], "note string")
    with pytest.raises(PySparkException, match="note"):
        profiling.conform_to_schema(df).collect()


def test_conform_fails_on_infinity(spark):
    df = spark.createDataFrame([(1.5,), (INF,)], "v double")
    with pytest.raises(PySparkException, match="column v"):
        profiling.conform_to_schema(df).collect()


def test_normalise_null_tokens_only_exact_tokens(spark):
    df = spark.createDataFrame([("NA",), ("",), (" NA ",), ("na",), ("  ",), (None,)], "s string")
    assert [r.s for r in profiling.normalise_null_tokens(df).collect()] == [None, None, " NA ", "na", "  ", None]


def test_table_definition_in_column_order(spark):
    df = spark.createDataFrame([(1.0, "a", dt.date(2021, 1, 1))], "n double, t string, d date")
    assert profiling.table_definition(df).first().definition == "n INT, t VARCHAR(400), d DATE"
