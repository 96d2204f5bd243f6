import os

import corpus_pipeline
from pyspark.sql import functions as F

DATA = os.environ["TEST_DATA_DIR"]


def test_all_stages_on_whole_documents(spark):
    got = corpus_pipeline.run(spark, os.path.join(DATA, "sf0.001"))
    totals = got.agg(F.count("*"), F.min("exact"), F.sum("n_tokens")).first()
    assert totals[0] > 50 and totals[1] and totals[2] > 10_000


def test_stages_with_odd_tables(spark):
    folder = os.path.join(DATA, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    odd = docs.withColumns({"text_key": F.lit("own"), "Size": F.lit(1), "taken": F.lit("own"), "row": F.lit(2), "score": F.lit(None)})
    for name, stage in corpus_pipeline.STAGES:
        for table in (odd, odd.limit(0)):
            out = stage(spark, table, folder)
            assert name == "tokenization" or [c.lower() for c in out.columns] == [c.lower() for c in table.columns]
            rows = out.count()
            assert rows == 0 if table is not odd else rows > 0
