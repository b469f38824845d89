"""The corpus operators applied to whole tables, one function ``(spark, folder)`` for each.

Results are digests and counts where an operator returns texts or records, so
that they are small enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profspark.llm import cluster_tree, fingerprint_groups, main_text, page_archive, piece_codec, quality_rules, repeated_passages, score_bounds, source_mix, toxicity, url_filter
from profspark.llm.common import is_training_row, words_joined
from profspark.session import work_dir

#: Which parts of the web are wanted; pages elsewhere are judged by their host's reputation.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
KEPT_QUALITY = 0.3
TOXIC = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    docs = _table(spark, folder, "documents")
    scored = quality_rules.score_quality(docs, quality_rules.fit_quality(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", (~is_training_row(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= KEPT_QUALITY).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.fit_toxicity(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", (~is_training_row(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    coded = piece_codec.encode_decode(_table(spark, folder, "documents"), tokenizer_model())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha256(ids).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeated passages take away, and the digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", _sha256(words_joined(F.col("text"))).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return fingerprint_groups.near_duplicate_groups(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture of the sources takes from every document."""
    mixed = source_mix.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", *source_mix.MIX_COLUMNS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in a new archive tells it."""
    archive = work_dir(spark, "page-archive")
    page_archive.write_archive(_table(spark, folder, "pages"), archive)
    header = page_archive.header
    return page_archive.read_archive(spark, archive).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        F.regexp_extract(header("WARC-Refers-To"), r"(-?\d+)>$", 1).cast("long").alias("refers_to"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def filtered_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of each twentieth vector."""
    return cluster_tree.nearest_neighbours(_table(spark, folder, "embeddings"))


def vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest whole-number products of each fiftieth vector."""
    return score_bounds.highest_products(_table(spark, folder, "embeddings"))
