import pytest

from seriesvault import schemas
from seriesvault.plans.reporting import find_by_key, prepare_lookups
from seriesvault.plans.warehouse import Warehouse
from seriesvault.session import new_work_dir
from tests.conftest import utc
from tests.helpers import rows_of

JAN = "2025-01-01"
CELLS = [(1, utc(2025, 2, 1), "A", 1.0), (2, utc(2025, 3, 1), "A", 9.0), (3, utc(2025, 4, 1), "A", 2.0),
         (1, utc(2025, 2, 1), "B", 5.0), (2, utc(2025, 3, 1), "B", 6.0), (2, utc(2025, 3, 1), "C", 7.0), (3, utc(2025, 4, 1), "D", 8.0)]


@pytest.fixture
def loaded(spark):
    """Three runs as applied in order, and each one's values."""
    cells = spark.createDataFrame(CELLS, "run_id long, started_at timestamp, series string, data double").selectExpr(
        "*", f"timestamp_ntz'{JAN}' AS date")
    wh = Warehouse(spark, new_work_dir(spark, "withdrawal_test"))
    fact = spark.createDataFrame([(1, "A", 2.0, 11), (2, "B", 6.0, 12), (3, "C", 7.0, None), (4, "D", 8.0, 14)], "fact_id long, series string, data double, series_id long")
    archive = spark.createDataFrame([(1, "A", 1.0), (2, "B", 5.0), (3, "A", 9.0)], "archive_id long, series string, data double")
    date = f"timestamp_ntz'{JAN}' AS date"
    wh.write("archive", schemas.conform(archive.selectExpr("*", date), schemas.ARCHIVE), 0)
    wh.commit_fact(schemas.conform(fact.selectExpr("*", date), schemas.APPLIED_FACT), 0)
    return wh, cells


def _state(wh):
    return rows_of(wh.read("fact").select("fact_id", "series", "data", "series_id")), rows_of(wh.read("archive").select("series", "data"))


def _rows_read(df):
    """The rows found, and how many the scan handed on to the filter."""
    found = df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return len(found), scan.metrics().apply("numOutputRows").value()


def test_lookup_skips_data_without_the_key(spark):
    wh = Warehouse(spark, new_work_dir(spark, "lookup_test"))
    rows = spark.range(20_000).selectExpr("id AS fact_id", "concat('S', id) AS series", "id * 2 AS area_id", "id AS series_id", f"timestamp_ntz'{JAN}' AS date")
    wh.commit_fact(schemas.conform(rows, schemas.FACT), 0)
    assert prepare_lookups(wh)
    assert not prepare_lookups(wh)
    assert _rows_read(find_by_key(wh, "area_id", 10_001)) == (0, 0)  # within the range of every file, but in none
    found, read = _rows_read(find_by_key(wh, "area_id", 10_000))
    assert found == 1 and read < 20_000
