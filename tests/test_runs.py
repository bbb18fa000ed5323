"""Rows joined with their runs, whether these are large or small."""

from seriesvault.operators import runs


def test_rows_of_large_small_and_unknown_runs(spark, monkeypatch):
    monkeypatch.setattr(runs, "LARGE_RUN_ROWS", 3)
    rows = spark.createDataFrame([(1, i) for i in range(4)] + [(2, 9)] + [(3, i) for i in range(5)], "run_id long, line_no int")
    known = spark.createDataFrame([(1, "a"), (2, "b"), (4, "c")], "run_id long, status string")
    joined = sorted(tuple(r) for r in runs.with_runs(rows, known).collect())
    assert joined == [(1, i, "a") for i in range(4)] + [(2, 9, "b")]
    left = sorted((tuple(r) for r in runs.with_runs(rows, known, "left").collect()), key=str)
    assert left == joined + [(3, i, None) for i in range(5)]
