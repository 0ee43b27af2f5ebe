"""Sketch-based queries checked against exact answers within their stated error."""

import math

import pytest

from salarium import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_titles_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clean = jobs.clean_salaries(spark, data_dir).select("experience_level", "job_title").collect()
    exact, rows = {}, {}
    for r in clean:
        exact.setdefault(r.experience_level, set()).add(r.job_title)
        rows[r.experience_level] = rows.get(r.experience_level, 0) + 1
    got = {r.experience_level: r for r in jobs.approx_distinct_titles(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for level, titles in exact.items():
        assert got[level].rows == rows[level]
        assert abs(got[level].distinct_titles - len(titles)) <= 0.05 * len(titles), level


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quartiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = {}
    for r in jobs.clean_salaries(spark, data_dir).select("experience_level", "salary_in_usd").collect():
        values.setdefault(r.experience_level, []).append(r.salary_in_usd)
    got = {r.experience_level: r for r in jobs.approx_salary_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for level, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[level].rows == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[level][name]
            # Positions (1-based) the value occupies in the sorted list.
            first = vs.index(v) + 1
            last = n - vs[::-1].index(v)
            target = math.ceil(q * n)
            distance = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert distance <= 0.01 * n, (level, name)
