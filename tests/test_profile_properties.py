"""Property check of grouped profiles against a plain Python reading of the type rule,
on generated number columns with nulls, NaN, infinities and wide values."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from almanac.operators.profiling import Profile

VALUES = st.one_of(
    st.none(),
    st.integers(min_value=-(2**40), max_value=2**40).map(float),
    st.integers(min_value=-(2**31) - 2, max_value=2**31 + 1).map(float),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.sampled_from([0.5, -1.25, 2.0, float("nan"), float("inf"), -float("inf")]),
)


def python_profile(values: list) -> tuple[bool, bool, str]:
    present = [v for v in values if v is not None and not math.isnan(v)]
    has_nulls = len(present) < len(values)
    whole = all(not math.isinf(v) and v == math.floor(v) for v in present)
    fits = all(-(2**31) <= v <= 2**31 - 1 for v in present)
    return has_nulls, whole, "INT" if whole and fits else "BIGINT" if whole else "DECIMAL(18, 4)"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(VALUES, max_size=8), min_size=20, max_size=60))
def test_grouped_profile_matches_python(spark, groups):
    rows = [(g, v, True) for g, values in enumerate(groups) for v in values]
    # Every group also gets a row outside the profiled scope, so empty groups exist.
    rows += [(g, 1.5, False) for g in range(len(groups))]
    df = spark.createDataFrame(rows, "g int, v double, in_scope boolean")
    got = {
        r.g: (r._c0.has_nulls, r._c0.all_whole, r._c0.sql_type)
        for r in Profile(df, ["v"], by=["g"], where=F.col("in_scope")).wide().collect()
    }
    for g, values in enumerate(groups):
        assert got[g] == python_profile(values), (g, values)
