"""Request plans for made-up gaps in a dataset's years."""

from seriesvault.plans.repair import lost_windows, plan_requests


def test_each_loss_is_in_one_request(spark):
    whole = range(1988, 2004)
    held = {"a": whole, "b": [y for y in whole if y != 1995], "c": [2003], "d": [1988]}
    rows = [("XX", s, n, y) for n, (s, years) in enumerate(sorted(held.items(), reverse=True)) for y in years] + [("YY", "e", 0, 1985)]
    lost = lost_windows(spark.createDataFrame(rows, "prefix string, series string, ordinal long, year int"))
    plan = sorted(tuple(r) for r in plan_requests(lost, size=2).collect())
    assert plan == [("XX", 0, 1990, 2000, ["d", "c"]), ("XX", 1, 1990, 2000, ["b"]), ("XX", 2, 2001, 2003, ["d", "c"])]  # c has 2003 alone
