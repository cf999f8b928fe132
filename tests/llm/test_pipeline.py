from pyspark.sql import functions as F

import corpus_pipeline


def test_mixing_keeps_all_documents_and_their_columns(spark, sf001, byte_bpe):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("a.b", F.lit(1))
    mixed = corpus_pipeline.mix_sources(spark, docs, sf001)
    assert mixed.columns == docs.columns
    assert mixed.select("doc_id").distinct().count() == docs.count()
