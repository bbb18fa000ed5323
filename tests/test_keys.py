from pyspark.sql import functions as F

from seriesvault.operators.keys import assign_keys, insert_if_absent


def test_assign_keys_equals_global_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(7)
    out = assign_keys(df, ["k"], "id", start=10, num_partitions=5)
    assert all(r.id == r.k + 11 for r in out.collect())


def test_numbered_rows_are_read_by_column(spark):
    df = spark.range(100).selectExpr("id AS k", "repeat('x', 100) AS wide")
    numbers = assign_keys(df, ["k"], "id").select("id")
    assert "wide" not in numbers._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in numbers.collect()) == list(range(1, 101))


def test_assign_keys_bounded_path(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    out = assign_keys(df, ["k"], "id", bounded=True)
    assert sorted((r.k, r.id) for r in out.collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_insert_if_absent_is_null_safe_and_stable(spark):
    existing = spark.createDataFrame([(1, "01", None, "EH"), (2, "02", "hours", "EH")],
                                     "measure_id long, measure_code string, measure_text string, prefix string")
    incoming = spark.createDataFrame(
        [("01", None, "EH"), ("02", "hours", "EH"), ("02", "Hours", "EH"), ("01", "count", "UA")],
        "measure_code string, measure_text string, prefix string")
    out = insert_if_absent(existing, incoming, ["measure_code", "measure_text", "prefix"],
                           "measure_id", ["prefix", "measure_code", "measure_text"])
    got = sorted((r.measure_id, r.measure_code, r.measure_text, r.prefix) for r in out.collect())
    assert got == [(1, "01", None, "EH"), (2, "02", "hours", "EH"),
                   (3, "02", "Hours", "EH"), (4, "01", "count", "UA")]
    again = insert_if_absent(out, incoming, ["measure_code", "measure_text", "prefix"],
                             "measure_id", ["prefix", "measure_code", "measure_text"])
    assert sorted(again.collect()) == sorted(out.collect())


def test_lookups_leave_the_rows_where_they_are(spark, data_dir):
    from seriesvault.operators.dimensions import lookup_keys
    from seriesvault.plans.model import CodeDimensions
    from seriesvault.sources.tables import Inputs

    rows = spark.range(100).selectExpr("'EHU' AS series", "timestamp_ntz'2024-01-01' AS date")
    # Its size isn't known before it is built, as for a calendar of a large history.
    calendar = rows.groupBy(F.col("date").alias("date_full")).agg(F.max(F.length("series")).cast("long").alias("date_id"))
    found = lookup_keys(rows, CodeDimensions(Inputs(spark, data_dir)).key_map, calendar)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.series_id, r.date_id) for r in found.collect()} == {(None, 3)}
