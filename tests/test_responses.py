"""Decoding stored responses; the payloads and the key below are made up for the tests."""

import datetime as dt
import json

from seriesvault.sources.responses import dead_letters, decode_responses, parse_responses

KEY = "made-up-key-123"
SCHEMA = ("run_id long, batch_id long, prefix string, series array<string>, start_year int, "
          "end_year int, payload string, error string")


def _responses(spark):
    good = json.dumps({"status": "ok", "series": [
        {"id": "A", "points": [{"year": 2025, "month": 1, "value": " 1.5 "},
                               {"year": 2025, "month": 2, "value": "-", "note": "P"}]},
        {"id": "B", "points": [{"year": 2025, "month": 3, "value": "x1"}]}]})
    rows = [(1, 0, "EH", ["A", "B"], 2025, 2026, good, None),
            (1, 1, "EH", ["C"], 2025, 2026, good[:40], None),
            (1, 2, "EH", ["D", "E"], 2025, 2026, None, f"429 for key={KEY} and {KEY}")]
    return spark.createDataFrame(rows, SCHEMA)


def test_decode_positions_values_and_notes(spark):
    got = sorted(tuple(r) for r in decode_responses(_responses(spark)).collect())
    assert got == [(1, 0, 0, "A", dt.datetime(2025, 1, 1), 1.5, None),
                   (1, 0, 1, "A", dt.datetime(2025, 2, 1), None, "P"),
                   (1, 0, 2, "B", dt.datetime(2025, 3, 1), None, None)]


def test_dead_letters_redact_and_classify(spark):
    letters = dead_letters(parse_responses(_responses(spark)), [KEY]).collect()
    by_series = {r.series: r for r in letters}
    assert set(by_series) == {"C", "D", "E"}
    assert by_series["C"].reason == "malformed" and by_series["C"].error is None
    assert by_series["D"].reason == "error" and by_series["D"].error == "429 for key=*** and ***"
    assert all(KEY not in str(v) for r in letters for v in r)
