"""Forecasts of made-up series, and the backtest over the stored ones."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from seriesvault.plans.forecast import forecast_cells, forecast_series
from seriesvault.plans.history import history_fact

START = 2000 * 12


def day(m):
    return dt.datetime(m // 12, m % 12 + 1, 1)


def forecasts(spark, series):
    rows = [(s, day(m), v) for s, values in series.items() for m, v in values.items()]
    found = defaultdict(dict)
    for r in forecast_cells(spark.createDataFrame(rows, "series string, date timestamp_ntz, data double")).collect():
        found[r.series, r.kind][r.date] = r.forecast
    return found


def test_season_and_slope_are_continued(spark):
    line = {START + i: 100.0 + 0.5 * i + 10 * (i % 12 == 3) for i in range(60)}
    gap = {m: v for m, v in line.items() if m not in (START + 20, START + 41)}
    found = forecasts(spark, {"line": line, "gap": gap, "short": dict(list(line.items())[:5]), "one": {START: 7.0}})
    for s in ("line", "gap"):
        for kind, first in (("forecast", 60), ("backtest", 48)):
            want = {day(START + i): pytest.approx(100.0 + 0.5 * i + 10 * (i % 12 == 3)) for i in range(first, first + 12)}
            assert found[s, kind] == want
    assert set(found) == {(s, k) for s in ("line", "gap") for k in ("forecast", "backtest")} | {("short", "forecast"), ("one", "forecast")}
    assert found["one", "forecast"] == {day(START + i): 7.0 for i in range(1, 13)}
    mean = pytest.approx((100.0 + 100.5 + 101.0 + 111.5 + 102.0) / 5, rel=0.01)  # recent months weigh a little more
    assert [found["short", "forecast"][day(START + i)] for i in range(5, 17)] == [mean] * 7 + [pytest.approx(line[START + i]) for i in range(5)]


def test_backtest_ignores_the_year_that_it_forecasts(spark):
    values = {START + i: 50.0 + i % 7 for i in range(40)}
    changed = {m: v * (100 if m > START + 27 else 1) for m, v in values.items()}
    found = forecasts(spark, {"a": values, "b": changed})
    assert found["a", "backtest"] == found["b", "backtest"]
    assert found["a", "forecast"] != found["b", "forecast"]


def test_backtest_beats_repeating_last_year(spark, data_dir):
    rows = forecast_series(spark, data_dir).collect()
    data = {(r.series, r.date): r.data for r in history_fact(spark, data_dir).collect() if r.data is not None}
    errors = defaultdict(lambda: [0.0, 0.0])
    for r in rows:
        assert math.isfinite(r.forecast)
        before = data.get((r.series, r.date.replace(year=r.date.year - 1)))
        if r.kind == "backtest" and r.data is not None and before is not None:
            errors[r.series][0] += abs(r.forecast - r.data)
            errors[r.series][1] += abs(before - r.data)
    better = sum(mine < naive for mine, naive in errors.values())
    assert better > len(errors) / 2, (better, len(errors))
