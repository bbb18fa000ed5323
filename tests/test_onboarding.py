"""A dataset's code lists arrive after its observations."""

from seriesvault.plans.history import build_history
from seriesvault.plans.onboarding import CODE_KEYS, add_datasets
from seriesvault.sources.tables import Inputs, OtherDatasets


def test_only_missing_keys_change(spark, data_dir):
    wh = build_history(spark, data_dir, "test-onboard", OtherDatasets(spark, data_dir, "EH"))
    before = {(r.series, r.date): r.asDict() for r in wh.read("fact").collect()}
    assert all(r["series_id"] is None for r in before.values() if r["series"].startswith("EH"))
    dims = {r.series_code: r.series_id for r in wh.read("dim_series").collect()}
    add_datasets(wh, Inputs(spark, data_dir))
    after = {(r.series, r.date): r.asDict() for r in wh.read("fact").collect()}
    known = {r.series_code: r.series_id for r in wh.read("dim_series").collect()}
    assert dims.items() <= known.items() and before.keys() == after.keys()
    for cell, row in after.items():
        assert row["series_id"] == known.get(row["series"])
        same = [c for c in row if c not in CODE_KEYS or before[cell]["series_id"] is not None]
        assert all(row[c] == before[cell][c] for c in same)
        assert all((row[k] is None) == (row["series_id"] is None) for k in CODE_KEYS)
    add_datasets(wh, Inputs(spark, data_dir))
    assert {(r.series, r.date): r.asDict() for r in wh.read("fact").collect()} == after
