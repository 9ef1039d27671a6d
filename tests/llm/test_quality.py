import os

from pyspark.sql import functions as F

from farebox.llm import quality


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    out = scored.where("held_out").toPandas()
    accuracy = [(out.predicted == out.quality)[out.quality == q].mean() for q in (0, 1)]
    assert min(accuracy) >= 0.93, accuracy
    print(accuracy, ((out.score - out.quality) ** 2).mean())


def test_odd_rows(spark):
    texts = [None, "", "word " * 30000, "fine words here"] + ["good text of many kinds", "!! && BAD !! &&"] * 40
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double").coalesce(2)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(4, 84)] + [(1, None), (2, 7), (4, 1), (5, 1)], "doc_id long, quality int")
    out = {r.doc_id: r.score for r in quality.score(docs, labels).collect()}
    assert len(out) == len(texts) and all(0 <= s <= 1 for s in out.values()) and out[0] == out[1]
    assert out[10] > 0.9 and out[11] < 0.1
    assert {r.score for r in quality.score(docs.limit(5), labels.where("quality = 7")).collect()} == {0.5}
    assert quality.score(docs.limit(0), labels).count() == 0
