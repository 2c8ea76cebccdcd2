"""Audience reports beside SQL statements of the same figures."""

from __future__ import annotations

import pytest

from almanac.plans import audience
from tests.conftest import duck_views, tables_dir


def _close(actual, expected, played):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected, strict=True):
        assert a[played] == pytest.approx(e[played], abs=1e-6)
        assert [x for i, x in enumerate(a) if i != played] == [x for i, x in enumerate(e) if i != played]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_report(spark, folder):
    d = tables_dir(folder)
    expected = sorted(duck_views(d).execute(audience.WEEKLY_AUDIENCE_SQL).fetchall(), key=lambda r: r[:2])
    _close(sorted(map(tuple, audience.weekly_audience_report(spark, d).collect()), key=lambda r: r[:2]), expected, 4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_programme_figures(spark, folder):
    d = tables_dir(folder)
    rows = audience.programme_audience(spark, d).collect()
    expected = sorted(duck_views(d).execute(audience.PROGRAMME_FIGURES_SQL).fetchall())
    _close(sorted(tuple(r)[:4] for r in rows), expected, 3)
    assert any(r.title for r in rows)
