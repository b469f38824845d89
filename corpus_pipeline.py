"""From raw documents to token ids: the corpus operators as stages of one pipeline.

Each stage takes all documents that the stage before it kept.  Its result is
written as Parquet and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profspark.llm.common import on_texts
from profspark.llm.fingerprint_groups import drop_near_duplicates
from profspark.llm.piece_codec import encode_decode
from profspark.llm.queries import tokenizer_model
from profspark.llm.repeated_passages import remove_repeated_passages
from profspark.llm.source_mix import mixture
from profspark.llm.toxicity import drop_toxic, fit_toxicity
from profspark.session import saved


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a model trained on the folder's labels."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    cut = on_texts(docs, remove_repeated_passages)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document may be repeated."""
    return mixture(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: ``doc_id, ids, decoded``."""
    return encode_decode(docs, tokenizer_model())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mixture", source_mixture),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
