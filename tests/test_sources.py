"""CSV code lists in dataset folders; the files and codes are made up for the tests."""

import os
import tempfile

import pytest

from seriesvault.sources.tables import read_dataset_folder, read_registry_csv


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_folder_lists_keep_zeros_match_names_ignoring_case(spark):
    folder = tempfile.mkdtemp(prefix="codes-")
    _write(folder, "Seasonal_Codes.csv", "seasonal_code,seasonal_text\nU,Not adjusted")
    _write(folder, "measure_codes.csv", "measure_text,measure_code\nCount,01\nSum,02")
    _write(folder, "AREA_CODES.csv",
           "area_type_code,area_code,area_text,state,state_id,area_fips_id\n3,0100000,North,NO,01,01000")
    lists = read_dataset_folder(spark, "file://" + folder, "OA")
    assert set(lists) == {"seasonal", "measure", "area"}
    assert sorted(tuple(r) for r in lists["measure"].collect()) == [("01", "Count", "OA"),
                                                                    ("02", "Sum", "OA")]
    area = lists["area"].first()
    assert (area.area_code, area.state_id, area.area_fips_id, area.area_type_code) == \
        ("0100000", "01", "01000", 3)


def test_missing_required_list_is_named(spark):
    folder = tempfile.mkdtemp(prefix="codes-")
    _write(folder, "seasonal_codes.csv", "seasonal_code,seasonal_text\nU,Not adjusted")
    _write(folder, "measure_codes.csv", "measure_code,measure_text\n01,Count")
    with pytest.raises(FileNotFoundError, match="area"):
        read_dataset_folder(spark, "file://" + folder, "OA")


def test_registry_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="registry-")
    _write(folder, "prefix.csv", "prefix_long,prefix,prefix_desc\nOSX,OS,Orders by segment")
    row = read_registry_csv(spark, os.path.join(folder, "prefix.csv")).first()
    assert tuple(row) == ("OS", "Orders by segment", "OSX")
