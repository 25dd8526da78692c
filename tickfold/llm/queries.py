"""The corpus jobs applied to the tables of a data folder.

Each function takes ``(spark, folder)`` and covers whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.decontamination import find_contamination
from tickfold.llm.language_model import fit_language_model, log_likelihoods
from tickfold.llm.licences import licence_notices
from tickfold.llm.mixing import mix_sources
from tickfold.llm.near_duplicates import near_duplicates
from tickfold.llm.neighbours import nearest_neighbours
from tickfold.llm.pseudonyms import pseudonymise
from tickfold.llm.quality import fit_quality, with_quality
from tickfold.llm.sharding import shard_by_bytes
from tickfold.llm.toxicity import fit_toxicity, with_toxicity

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of near equal bytes, with a checksum of each text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return shard_by_bytes(docs, SHARDS).select(
        "doc_id", "size", F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2,
    1 in turn and holds half as many words again as the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.5, most=2.0).select("doc_id", "size", "source_size", "target", "taken")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word."""
    found = find_contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def _fold(folds: int) -> Column:
    """A document's fold, from 0, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from two thirds of the labels."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _fold(3) == 1
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return with_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being of good quality, learned from four fifths of the labels."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _fold(5) == 0
    model = fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return with_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies."""
    return near_duplicates(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by
    pseudonyms, under the key in ``spark.tickfold.pseudonymKey``."""
    key = spark.conf.get("spark.tickfold.pseudonymKey", "change this key")
    return pseudonymise(_table(spark, folder, "documents").select("doc_id", "text"), key)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names in a notice."""
    return licence_notices(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licences")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of six sevenths of them."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _fold(7) == 2
    model = fit_language_model(docs.where(~held_out))
    return log_likelihoods(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
