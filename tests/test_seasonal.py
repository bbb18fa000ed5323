"""Seasonal adjustment of made-up series against the definition, month by month."""

import datetime as dt
import statistics

import pytest

from seriesvault.plans.analytics import decompose


def expected(values):
    trend = {}
    for m, v in values.items():
        around = [values.get(m + i) for i in range(-6, 7)]
        if all(x is not None and x > 0 for x in around):
            trend[m] = (around[0] / 2 + sum(around[1:-1]) + around[-1] / 2) / 12
    raw = {k: [values[m] / t for m, t in trend.items() if m % 12 == k] for k in range(12)}
    if not all(raw.values()):
        return {m: (trend.get(m), None, None) for m in values}
    raw = {k: statistics.mean(x) for k, x in raw.items()}
    factor = {k: x / statistics.mean(raw.values()) for k, x in raw.items()}
    return {m: (trend.get(m), factor[m % 12], v if v is None else v / factor[m % 12]) for m, v in values.items()}


def test_factors_match_the_definition(spark):
    start = 2000 * 12
    whole = {start + i: 100.0 + i + 10 * (i % 12) for i in range(48)}
    gap = {m: v for m, v in whole.items() if m != start + 20} | {start + 30: None}
    series = {"whole": whole, "gap": gap, "short": dict(list(whole.items())[:20]), "zero": whole | {start + 24: 0.0}}
    rows = [(s, dt.datetime(m // 12, m % 12 + 1, 1), v) for s, x in series.items() for m, v in x.items()]
    table = spark.createDataFrame(rows, "series string, date timestamp_ntz, data double")
    found = {(r.series, r.date.year * 12 + r.date.month - 1): (r.trend, r.factor, r.adjusted) for r in decompose(table).collect()}
    assert len(found) == len(rows)
    for s, values in series.items():
        for m, want in expected(values).items():
            assert [x is None for x in found[s, m]] == [x is None for x in want], (s, m)
            assert [x for x in found[s, m] if x is not None] == pytest.approx([x for x in want if x is not None])
