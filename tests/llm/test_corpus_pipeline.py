"""The whole pipeline over small tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import DATA_DIR


def test_pipeline_keeps_clean_texts_once(spark):
    labels = spark.read.parquet(f"{DATA_DIR}/sf0.01/labels.parquet")
    docs = spark.read.parquet(f"{DATA_DIR}/sf0.01/documents.parquet").orderBy("doc_id").limit(200)
    # Made up: copies in capitals, repeated rows, and rows without text or any value.
    copies = docs.withColumn("doc_id", F.col("doc_id") + 1_000_000).withColumn("text", F.upper("text"))
    empty = docs.limit(1).select(*[F.lit(None).cast(t.dataType).alias(t.name) for t in docs.schema])
    blank = docs.limit(1).withColumn("doc_id", F.lit(-1).cast("long")).withColumn("text", F.lit(""))
    root = tempfile.mkdtemp(prefix="corpus-")
    labels.write.parquet(f"{root}/labels.parquet")
    docs.unionByName(docs.limit(20)).unionByName(copies).unionByName(empty).unionByName(blank).write.parquet(f"{root}/documents.parquet")
    found = corpus_pipeline.run(spark, root)
    texts = {r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    ids = found.groupBy("doc_id").count().collect()
    assert ids and not found.where(F.col("doc_id") > 0).isEmpty()
    assert len({(r.doc_id or 0) % 1_000_000 for r in ids}) == len(ids)  # never a text and its copy
    assert {r.decoded or None for r in found.select("decoded").collect()} <= {t or None for t in texts}


def test_pipeline_over_an_empty_table(spark):
    root = tempfile.mkdtemp(prefix="corpus-")
    spark.read.parquet(f"{DATA_DIR}/sf0.01/labels.parquet").write.parquet(f"{root}/labels.parquet")
    spark.read.parquet(f"{DATA_DIR}/sf0.01/documents.parquet").limit(0).write.parquet(f"{root}/documents.parquet")
    assert corpus_pipeline.run(spark, root).isEmpty()
