"""Approximate jobs against exact answers computed by DuckDB on the same tables."""

import math

from seriesvault.plans import analytics, reference_sql

_VALUES = f"""
WITH {reference_sql._STAGED}
SELECT substr(series, 1, 2) AS prefix, right(series, 2) AS measure_code,
       abs(data - prev_data) / abs(prev_data) AS v
FROM pairs
WHERE prev_run_id IS NOT NULL AND data IS NOT NULL AND prev_data IS NOT NULL
  AND data <> prev_data AND prev_data <> 0
"""


def test_revision_quantiles_within_rank_error(spark, duck, data_dir):
    values = {}
    for prefix, measure, v in duck.execute(_VALUES).fetchall():
        values.setdefault((prefix, measure), []).append(v)
    got = analytics.revision_quantiles(spark, data_dir).collect()
    assert {(r.prefix, r.measure_code) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r.prefix, r.measure_code)])
        n = len(vs)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_series_within_five_percent(spark, duck, data_dir):
    exact = {(p, k, m.replace(tzinfo=None)): (rows, d) for p, k, m, rows, d in duck.execute("""
        SELECT r.prefix, r.kind, date_trunc('month', r.started_at)::TIMESTAMP, count(*),
               count(DISTINCT o.series)
        FROM observations o JOIN load_runs r USING (run_id) GROUP BY 1, 2, 3""").fetchall()}
    got = analytics.approx_distinct_series(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, distinct = exact[(r.prefix, r.kind, r.month)]
        assert r.rows == rows
        assert abs(r.distinct_series - distinct) <= 0.05 * distinct


_LAGGED = f"""
WITH {reference_sql._STAGED},
first AS (SELECT series, date, min(started_at) AS first_at FROM pairs GROUP BY series, date)
SELECT substr(p.series, 1, 2) AS prefix,
       (year(p.started_at) * 12 + month(p.started_at))
         - (year(f.first_at) * 12 + month(f.first_at)) AS lag_months,
       abs(p.data - p.prev_data) / abs(p.prev_data) AS v
FROM pairs p JOIN first f USING (series, date)
WHERE p.prev_run_id IS NOT NULL AND p.data IS NOT NULL AND p.prev_data IS NOT NULL
  AND p.data <> p.prev_data AND p.prev_data <> 0
"""


def test_revision_quantiles_by_lag_within_rank_error(spark, duck, data_dir):
    values = {}
    for prefix, lag, v in duck.execute(_LAGGED).fetchall():
        values.setdefault((prefix, lag), []).append(v)
    got = analytics.revision_quantiles_by_lag(spark, data_dir).collect()
    assert {(r.prefix, r.lag_months) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r.prefix, r.lag_months)])
        n = len(vs)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
