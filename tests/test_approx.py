"""Approximate reports stay within their stated error against exact answers from DuckDB."""

from __future__ import annotations

import bisect

import duckdb
import pytest

from gustline.jobs import feed


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in ("readings",):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


def _rank_ok(sorted_vals, value, q, tol=0.01):
    """value is an element whose rank range overlaps q*n within max(1, tol*n)."""
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value)
    if lo == hi:
        return False
    target = q * n
    slack = max(1.0, tol * n)
    return lo - slack <= target <= hi + slack


def test_power_quantiles_within_one_percent_rank(spark, data_dir, duck):
    got = feed.approx_power_quantiles(spark, f"{data_dir}/sf0.01").collect()
    values = {}
    for tid, p in duck.sql(f"SELECT turbine_id, power_output FROM ({feed.CLEAN_READINGS_DAILY_SQL})").fetchall():
        values.setdefault(tid, []).append(p)
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[r["turbine_id"]])
        assert r["n"] == len(vals)
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert _rank_ok(vals, r[name], q), (r["turbine_id"], name)


def test_iqr_bounds_within_one_percent_rank(spark, data_dir, duck):
    got = feed.approx_iqr_bounds(spark, f"{data_dir}/sf0.01").collect()
    values = {}
    rows = duck.sql(f"SELECT turbine_id, date, power_output FROM ({feed.FEED_DEDUP_NAN_AS_NULL_SQL}) "
                    "WHERE power_output IS NOT NULL").fetchall()
    for tid, d, p in rows:
        values.setdefault((tid, d), []).append(p)
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r["turbine_id"], r["date"])])
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["q1"], 0.25) and _rank_ok(vals, r["q3"], 0.75)
        assert abs(r["lower"] - (r["q1"] - 1.5 * (r["q3"] - r["q1"]))) < 1e-9


def test_daily_turbines_within_five_percent(spark, data_dir, duck):
    got = {r["date"]: (r["turbines"], r["rows"])
           for r in feed.approx_daily_turbines(spark, f"{data_dir}/sf0.01").collect()}
    exact = duck.sql("SELECT CAST(timestamp AS DATE), count(DISTINCT turbine_id), count(*) FROM readings "
                     "WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for d, turbines, rows in exact:
        approx, n = got[d]
        assert n == rows
        assert abs(approx - turbines) <= 0.05 * turbines
