"""Wide frames of many series and back."""

import datetime as dt

from seriesvault.operators.reshape import unpivot_series, widen


def test_frame_of_many_series_has_few_columns_and_loses_no_cell(spark):
    codes, dates = [f"S.{i:02}`x" for i in range(7)], [dt.datetime(2020, m, 1) for m in (1, 2)]
    held = {(d, s): float(i) for i, (d, s) in enumerate((d, s) for d in dates for s in codes)}
    del held[dates[1], codes[3]]
    cells = spark.createDataFrame([(*k, v) for k, v in held.items()], "date timestamp_ntz, series string, data double")
    wide, header = widen(cells, width=3)
    assert wide.columns == ["block", "date", "c0", "c1", "c2"]
    assert wide.count() == 3 * len(dates)
    found = [tuple(r) for r in unpivot_series(wide, header=header).collect()]
    assert len(found) == len(codes) * len(dates)
    assert {(d, s): v for d, s, v in found} == {(d, s): held.get((d, s)) for d in dates for s in codes}
