"""From raw documents to a mixed, tokenised training corpus, in stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before it kept. Its
result is written as Parquet and read again, so a lost executor costs one stage's tasks at most. A stage
may also be run alone: each applies the session's settings, which keep batches of long texts small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, jaccard_join, mixing, personal_data, quality
from farebox.llm.storage import stored
from farebox.session import configure


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labels, does not reject."""
    labels = configure(spark).read.parquet(f"{data_dir}/labels.parquet").where(~quality.held_out())
    return quality.score(docs, labels, output="_quality").where("_quality >= 0.5").drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    configure(spark)
    return jaccard_join.keep_one(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    configure(spark)
    return personal_data.redact(docs).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, and those of small sources again to meet the target weights."""
    configure(spark)
    return mixing.mix(docs).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    configure(spark)
    return bpe.encode(docs, bpe.default_ranks()).drop("text", "n_chars").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality", keep_good_text),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = configure(spark).read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
