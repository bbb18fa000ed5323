"""Dimensions from files; names and codes are made up."""

import pytest

from seriesvault.plans.catalog import build_dimensions_from_folders
from seriesvault.sources.tables import FolderInputs


def write(root, sectors='sector_text,sector_code\n"""Quoted"", with\ncomma ",00000001\n"",00000002\n,00000003\n'):
    (root / "registry.csv").write_text("prefix,prefix_desc,prefix_long\nTS,d,l\nUX,d,l\n")
    for prefix, rename in (("TS", str), ("UX", str.capitalize)):
        folder = root / prefix
        folder.mkdir()
        (folder / rename("seasonal_codes.csv")).write_text("seasonal_code,seasonal_text\nU,Not adjusted\n")
        (folder / rename("measure_codes.csv")).write_text("measure_text,measure_code\n É ,03\n")
        (folder / rename("area_codes.csv")).write_text("area_code,area_text,area_type_code,state,state_id,area_fips_id\n0000001, A ,1,,01,00001\n")
    (root / "TS" / "sector_codes.csv").write_text(sectors)


def test_values_come_back_as_written(spark, tmp_path):
    write(tmp_path)
    rows = {(r.dimension, r.prefix, r.code, r.label) for r in build_dimensions_from_folders(spark, str(tmp_path)).collect()}
    assert {r for r in rows if r[0] != "series"} == {
        ("sector", "TS", "00000001", '"Quoted", with\ncomma '), ("sector", "TS", "00000002", ""), ("sector", "TS", "00000003", None),
        ("sector", "UX", "none", "default no sector"), *[(k, p, c, t) for p in ("TS", "UX") for k, c, t in (("measure", "03", " É "), ("area", "0000001", " A "))]}
    assert {r[2] for r in rows if r[0] == "series"} == {*[f"TSU00000010000000{i}03" for i in (1, 2, 3)], "UXU000000103"}


def test_a_missing_file_is_named_before_anything_is_built(spark, tmp_path):
    write(tmp_path)
    (tmp_path / "UX" / "Area_codes.csv").rename(tmp_path / "elsewhere.csv")
    with pytest.raises(FileNotFoundError, match="UX.*area"):
        FolderInputs(spark, str(tmp_path))
