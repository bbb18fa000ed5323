from pyspark.sql import functions as F

from seriesvault.operators.universe import batch_series, series_universe


def _lists(spark, n_series):
    registry = spark.createDataFrame([("EH", "d", "l")], "prefix string, prefix_desc string, prefix_long string")
    seasonal = spark.createDataFrame([("EH", "U", "t")], "prefix string, seasonal_code string, seasonal_text string")
    measure = spark.createDataFrame([("EH", "01", "m")], "prefix string, measure_code string, measure_text string")
    sector = spark.createDataFrame([], "prefix string, sector_code string, sector_text string")
    area = spark.createDataFrame([("EH", f"{i:07d}") for i in range(n_series)], "prefix string, area_code string")
    return registry, seasonal, measure, sector, area


def test_batch_edges(spark):
    for n, sizes in [(0, []), (49, [49]), (50, [50]), (51, [50, 1]), (100, [50, 50])]:
        uni = series_universe(*_lists(spark, n))
        got = [r.n for r in batch_series(uni).select("batch_id", F.size("series").alias("n"))
               .orderBy("batch_id").collect()]
        assert got == sizes


def test_ordinal_follows_loop_order_and_codes_keep_zeros(spark):
    registry = spark.createDataFrame([("OS", "d", "l"), ("OA", "d", "l")],
                                     "prefix string, prefix_desc string, prefix_long string")
    seasonal = spark.createDataFrame([("OS", "U", "u"), ("OA", "U", "u")], "prefix string, seasonal_code string, seasonal_text string")
    measure = spark.createDataFrame([("OS", "02", "b"), ("OS", "01", "a"), ("OA", "02", "b")],
                                    "prefix string, measure_code string, measure_text string")
    sector = spark.createDataFrame([("OS", "10000000", "x"), ("OS", "00000000", "y")],
                                   "prefix string, sector_code string, sector_text string")
    area = spark.createDataFrame([("OS", "0100000"), ("OS", "0000000"), ("OA", "0100000")],
                                 "prefix string, area_code string")
    uni = {r.series_code: r for r in series_universe(registry, seasonal, measure, sector, area).collect()}
    assert uni["OAU010000002"].ordinal == 0 and uni["OAU010000002"].sector_code is None
    os_order = sorted((r for r in uni.values() if r.prefix == "OS"), key=lambda r: r.ordinal)
    assert [r.series_code for r in os_order] == [
        "OSU00000000000000001", "OSU01000000000000001", "OSU00000001000000001", "OSU01000001000000001",
        "OSU00000000000000002", "OSU01000000000000002", "OSU00000001000000002", "OSU01000001000000002"]
