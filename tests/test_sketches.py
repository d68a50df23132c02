"""Approximate and sampled views, checked against their error bounds against exact answers."""

import math

import pytest
from oracle import duck

from stratus.operators.skill_sql import POLL_COLUMNS
from stratus.plans import analytics

POLLS = f"SELECT DISTINCT {POLL_COLUMNS} FROM current_weather WHERE id IS NOT NULL AND date_unix IS NOT NULL"


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_distinct_cities_within_bounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r.date: r.cities for r in analytics.run_approx_distinct_cities_daily(spark, tables).collect()}
    _, rows = duck(tables, "SELECT CAST(date_unix AS DATE), count(DISTINCT id) FROM current_weather "
                           "WHERE id IS NOT NULL AND date_unix IS NOT NULL GROUP BY 1")
    exact = dict(rows)
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert got[d] == n if n <= 10 else abs(got[d] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_quantiles_within_rank_error(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r.id: r for r in analytics.run_approx_temp_quantiles(spark, tables).collect()}
    _, rows = duck(tables, f"SELECT id, list(main_temp) FROM ({POLLS}) WHERE main_temp IS NOT NULL GROUP BY id")
    values = dict(rows)
    assert set(got) == set(values)
    for i, vs in values.items():
        g = got[i]
        assert g.polls == len(vs)
        for q, v in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            assert v in vs
            below = sum(x < v for x in vs) / len(vs)
            at_or_below = sum(x <= v for x in vs) / len(vs)
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (i, q, v)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_heavy_cities_within_bounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r.id: r.approx_rows for r in analytics.run_approx_heavy_cities(spark, tables).collect()}
    _, rows = duck(tables, "SELECT id, count(*) FROM current_weather WHERE id IS NOT NULL GROUP BY id")
    counts = dict(rows)
    n = sum(counts.values())
    for i, c in counts.items():
        if c >= 0.011 * n:
            assert i in got
        if c <= 0.009 * n:
            assert i not in got
        if i in got:
            assert abs(got[i] - c) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_audit_sample_is_repeatable_and_binomial(spark, request, folder):
    tables = request.getfixturevalue(folder)
    a = sorted(map(tuple, analytics.run_audit_sample(spark, tables).collect()))
    b = sorted(map(tuple, analytics.run_audit_sample(spark, tables).collect()))
    assert a == b
    _, polls = duck(tables, f"SELECT id, date_unix, datetime_extracted FROM ({POLLS})")
    assert len(set(a)) == len(a)
    present = {(i, d.replace(tzinfo=None), e.replace(tzinfo=None)) for i, d, e in polls}
    assert set(a) <= present
    m = len(polls)
    assert abs(len(a) - 0.01 * m) <= 4 * math.sqrt(m * 0.01 * 0.99)
