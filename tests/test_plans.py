"""Physical plans: filters reach the Parquet scan, profiles read a table once and
stay in the JVM, and small request tables are broadcast rather than shuffled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from almanac.operators import extract, profiling
from almanac.plans import extracts
from almanac.session import read_table
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_filters_are_pushed_to_the_scan(spark):
    visits = read_table(spark, tables_dir("sf0.01"), "visits")
    plan = _formatted(extract.filter_destination_day(visits, "PS_PLAYER", "20240417"))
    assert "EqualTo(dt,20240417)" in plan
    assert "EqualTo(destination,PS_PLAYER)" in plan


def test_weekly_day_key_folds_into_a_pushed_literal(spark):
    visits = read_table(spark, tables_dir("sf0.01"), "visits")
    plan = _formatted(extracts.weekly_extract_rows(visits, "PS_PLAYER", dt.date(2024, 4, 17)))
    assert "EqualTo(dt,20240408)" in plan
    assert "ReadSchema: struct<dt:string,visit_id:bigint,destination:string>" in plan


def test_profile_reads_once_without_python(spark):
    visits = read_table(spark, tables_dir("sf0.01"), "visits")
    plan = _formatted(profiling.profile_columns(visits))
    assert plan.count("Location: InMemoryFileIndex") == 1
    assert "EvalPython" not in plan
    assert "HashAggregate" in plan


def test_requests_meet_visits_that_are_reduced_before_their_first_shuffle(spark):
    d = tables_dir("sf0.01")
    run_args, visits = read_table(spark, d, "run_args"), read_table(spark, d, "visits")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = _formatted(extracts.requested_day_rows(extracts.daily_extract_requests(run_args), visits))
        gaps = _formatted(extracts.request_gaps(run_args, visits))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for plan, read in ((rows, "struct<dt:string,visit_id:bigint,destination:string>"), (gaps, "struct<dt:string,destination:string>")):
        after_scan = plan[plan.index(f"ReadSchema: {read}"):]
        assert after_scan.index(") HashAggregate") < after_scan.index(") Exchange")


def test_filtered_profile_pushes_its_filter_and_keeps_empty_groups(spark):
    visits = read_table(spark, tables_dir("sf0.01"), "visits")
    profile = profiling.Profile(visits, by=("dt",), where=F.col("destination") == "PS_PLAYER").wide()
    assert "EqualTo(destination,PS_PLAYER)" in _formatted(profile)
    assert profile.count() == visits.select("dt").distinct().count()


def test_day_scan_prunes_partitions_of_a_partitioned_table(spark):
    from almanac.session import new_run_dir

    folder = new_run_dir(spark, "partitioned") + "/visits"
    read_table(spark, tables_dir("sf0.001"), "visits").write.partitionBy("dt").parquet(folder)
    previous = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        visits = spark.read.parquet(folder)
        day = extract.day_partition_scan(visits, "20240417")
        plan = _formatted(day)
        assert "PartitionFilters: [isnotnull(dt" in plan and "(dt" in plan and "= 20240417)" in plan
        expected = read_table(spark, tables_dir("sf0.001"), "visits").where("dt = '20240417'").count()
        assert day.count() == expected
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", previous)


def test_documents_are_parsed_once_each_step(spark):
    from almanac.sources import programme_docs

    docs = read_table(spark, tables_dir("sf0.01"), "programme_docs")
    plan = _formatted(programme_docs.flat_documents(docs))
    # The envelope's member is parsed as text and as an object, then by its schema.
    assert plan.count("from_json(") == 3


def test_rejections_read_the_batches_once(spark):
    from almanac.plans.publishing import publish_rejections

    assert _formatted(publish_rejections(spark, tables_dir("sf0.01"))).count("Location: InMemoryFileIndex") == 1
