"""Golden refresh cases on small made-up rows, and the bucketed lag against brute force."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from seriesvault.operators.revisions import (consecutive_vintages, detect_revisions,
                                             fold_cells, upsert_fact, value_revisions)
from seriesvault.operators.runs import run_cells
from tests.conftest import utc

D = dt.datetime(2024, 1, 1)
T1, T2 = utc(2024, 2, 1), utc(2024, 3, 1)
ROW = ("run_id long, batch_id long, line_no int, series string, date timestamp_ntz, data double, "
       "started_at timestamp, earliness long")


def _fact(spark):
    rows = [(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0), (4, "d", None), (5, "e", 5.0),
            (6, "g", 7.0), (7, "h", None), (8, "x", 9.0)]
    return spark.createDataFrame([(i, s, v, D, T1) for i, s, v in rows],
                                 "fact_id long, series string, data double, date timestamp_ntz, retrieval_date timestamp")


def _staged(spark):
    # Staging after collapse: one value per cell (g's 7.1 then 7.2 collapsed to 7.2).
    rows = [("a", 1.0), ("b", 2.5), ("c", None), ("d", 4.0), ("f", 6.0), ("g", 7.2),
            ("h", None), ("x", 9.5)]
    return spark.createDataFrame([(s, D, v) for s, v in rows], "series string, date timestamp_ntz, data double")


def test_upsert_overwrites_with_null_and_keeps_unstaged(spark):
    out = {r.series: r for r in upsert_fact(_fact(spark), _staged(spark), T2).collect()}
    assert len(out) == 9
    assert out["c"].data is None and out["d"].data == 4.0 and out["e"].data == 5.0
    assert out["g"].data == 7.2 and out["x"].data == 9.5
    assert out["f"].fact_id == 9 and out["f"].retrieval_date.replace(tzinfo=None) == T2.replace(tzinfo=None)
    assert out["b"].fact_id == 2 and out["b"].retrieval_date == out["a"].retrieval_date


def test_upsert_replay_changes_nothing(spark):
    once = upsert_fact(_fact(spark), _staged(spark), T2)
    twice = upsert_fact(once, _staged(spark), T2)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_detect_revisions_default_and_null_safe(spark):
    plain = {r.series for r in detect_revisions(_fact(spark), _staged(spark)).collect()}
    assert plain == {"b", "g", "x"}
    safe = {r.series for r in detect_revisions(_fact(spark), _staged(spark), null_safe=True).collect()}
    assert safe == {"b", "c", "d", "g", "x"}


def test_fold_takes_last_run_even_null_and_first_time(spark):
    rows = [(1, 0, 0, "s", D, 1.0, T1, 0), (2, 0, 0, "s", D, None, T2, 0),
            (2, 0, 1, "t", D, 3.0, T2, -5), (2, 0, 0, "t", D, 2.0, T2, 0),
            # A late redelivery (smaller earliness) of t's last row with another value.
            (2, 0, 1, "t", D, 9.0, T2, -9)]
    out = {r.series: r for r in fold_cells(spark.createDataFrame(rows, ROW)).collect()}
    assert out["s"].data is None and out["s"].first_run == 1
    assert out["t"].data == 3.0


def test_archive_precision_of_doubles(spark):
    cells = spark.createDataFrame(
        [(1, T1, "s", D, 16777216.0), (2, T2, "s", D, 16777217.0)],
        "run_id long, started_at timestamp, series string, date timestamp_ntz, data double")
    assert value_revisions(consecutive_vintages(cells)).count() == 1


def test_bucketed_lag_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for run, cell in itertools.product(range(60), range(4)):
        if rnd.random() < 0.7:
            start = base + dt.timedelta(hours=run * 5 + (run % 3))
            value = None if rnd.random() < 0.1 else float(rnd.randint(0, 3))
            rows.append((run, start, f"s{cell}", D, value))
    cells = spark.createDataFrame(rows, "run_id long, started_at timestamp, series string, date timestamp_ntz, data double")
    got = {(r.series, r.run_id): r.prev_run_id
           for r in consecutive_vintages(cells, bucket_seconds=3600 * 24).collect()}
    expected = {}
    for cell in {r[2] for r in rows}:
        ordered = sorted((r for r in rows if r[2] == cell), key=lambda r: (r[1], r[0]))
        for prev, cur in zip([None] + ordered, ordered):
            expected[(cell, cur[0])] = prev[0] if prev else None
    assert got == expected


def test_vintages_are_dealt_out_by_cell_once(spark):
    rows = spark.createDataFrame([(1, 0, 0, "s", D, 1.0, T1, 0), (2, 0, 0, "s", D, 2.0, T2, 0)], ROW)
    pairs = consecutive_vintages(run_cells(rows))
    assert [r.prev_data for r in pairs.orderBy("run_id").collect()] == [None, 1.0]
    plan = pairs.groupBy("series", "date").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
