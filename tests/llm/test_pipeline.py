import os

from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm.storage import stored
from farebox.session import SESSION_SETTINGS


def test_stages_take_effect(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, folder), "stage")
        assert docs.columns == before.columns
        rows[name] = (before.select("doc_id").distinct().count(), docs.select("doc_id").distinct().count())
    assert rows["quality"][0] > rows["quality"][1] > 0.7 * rows["quality"][0] and rows["near copies"][0] > rows["near copies"][1]
    assert rows["personal data"][0] == rows["source mix"][1]
    assert docs.where(F.regexp_like("text", F.lit("[a-z0-9]@[a-z0-9]+[.]"))).count() == 0
    out = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert out.where("n_tokens > 0").count() == docs.where("text != ''").count()


def test_each_stage_run_alone_keeps_batches_of_texts_small(spark, tmp_path):
    # made-up texts and labels
    docs = spark.createDataFrame([(i, f"made up text number {i} of a few", "web", "en", 30) for i in range(4)],
                                 "doc_id long, text string, source string, lang string, n_chars long")
    docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality").write.parquet(f"{tmp_path}/labels.parquet")
    small = "spark.sql.execution.arrow.maxBytesPerBatch"
    for name, stage in corpus_pipeline.STAGES:
        spark.conf.unset(small)
        stage(spark, docs, str(tmp_path))
        assert spark.conf.get(small) == SESSION_SETTINGS[small], name
