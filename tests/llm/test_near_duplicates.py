"""Which rows near-duplicate removal keeps, and which it moves."""

from pyspark.sql import functions as F

from seriesvault.llm.similarity_join import drop_near_duplicates


def test_documents_without_near_copies_stay_where_they_are(spark):
    # Texts of made-up words, one of them given twice, one without words and one that is null.
    words = F.expr("concat_ws(' ', transform(sequence(1, 12), i -> md5(concat(greatest(id, 1), '-', i))))")
    text = F.when(F.col("id") == 18, " \n").when(F.col("id") < 19, words)
    docs = spark.range(0, 20, 1, 4).select(F.col("id").alias("doc_id"), text.alias("text"), F.spark_partition_id().alias("part"))
    kept = drop_near_duplicates(docs).withColumn("now", F.spark_partition_id()).collect()
    assert sorted(r.doc_id for r in kept) == [0, *range(2, 20)]
    assert all(r.part == r.now for r in kept if r.doc_id > 1)
