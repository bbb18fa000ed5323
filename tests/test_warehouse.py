from pyspark.sql import functions as F

from seriesvault import schemas
from seriesvault.plans.warehouse import Warehouse
from seriesvault.session import new_work_dir


def test_init_is_idempotent_and_keeps_rows(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-init"))
    wh.init()
    row = [(1, 3, "0100000", "North", "NO", "01", "01000", "EH")]
    wh.write("dim_area", spark.createDataFrame(row, schemas.DIM_AREA), 1)
    wh.init()
    counts = {r.table_name: r.row_count for r in wh.row_counts().collect()}
    assert counts == {**{t: 0 for t in schemas.WAREHOUSE_TABLES}, "dim_area": 1}


def test_archive_of_uncommitted_run_is_invisible_and_replaced(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-restart"))
    wh.init()
    run = wh.next_run()
    archive = spark.createDataFrame([], schemas.ARCHIVE).unionByName(
        spark.range(1).select(F.lit(1).cast("long").alias("archive_id"),
                              *[F.lit(None).cast(f.dataType).alias(f.name)
                                for f in schemas.ARCHIVE.fields[1:]]))
    wh.write("archive", archive, run)
    assert wh.read("archive").count() == 0
    assert wh.next_run() == run
    wh.write("archive", archive, run)
    wh.commit_fact(spark.createDataFrame([], schemas.FACT), run)
    assert wh.read("archive").count() == 1
