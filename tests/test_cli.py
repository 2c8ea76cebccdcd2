"""The command line runs a job and writes its result to a new folder."""

from __future__ import annotations

import pytest

from almanac.__main__ import JOBS, main
from almanac.plans import calendar
from almanac.session import new_run_dir
from tests.conftest import tables_dir


def test_list_names_jobs(capsys):
    assert main(["--list"]) == 0
    assert "publish_table" in capsys.readouterr().out.split()


def test_job_writes_a_new_folder_and_never_replaces_it(spark):
    out = new_run_dir(spark, "cli") + "/calendar"
    assert main(["run_calendar", tables_dir("sf0.001"), "--output", out], spark=spark) == 0
    written = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    expected = sorted(map(tuple, calendar.run_calendar(spark, tables_dir("sf0.001")).collect()), key=repr)
    assert written == expected
    with pytest.raises(Exception):
        main(["run_calendar", tables_dir("sf0.001"), "--output", out], spark=spark)


def test_unknown_job_is_refused():
    assert "nope" not in JOBS
    with pytest.raises(SystemExit):
        main(["nope", "/nowhere"])
