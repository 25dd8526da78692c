"""From raw documents to shards for training.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage
before kept.  ``run`` writes every stage's result below the shared checkpoint
folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.decontamination import find_contamination
from tickfold.llm.mixing import mix_sources, mixed_documents
from tickfold.llm.near_duplicates import without_near_duplicates
from tickfold.llm.quality import fit_quality, with_quality
from tickfold.llm.queries import SHARDS, SOURCE_WEIGHTS
from tickfold.llm.sharding import shard_by_bytes
from tickfold.session import job_dir

LEAST_QUALITY = 0.3
#: Columns that the stages work on.
USED = ("doc_id", "text", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """``stage`` returning the columns it was given, whatever their names: those it
    has no use for can't meet the ones it adds."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        names = [c if c in USED else f"_kept_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), folder).select(*names).toDF(*docs.columns)
    return run_stage


@keeping_columns
def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = with_quality(docs, model, score_column="quality_score")
    return scored.where(F.col("quality_score") >= LEAST_QUALITY)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


@keeping_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(~F.col("contaminated"))


@keeping_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many words as before, with the sources at their weights: some documents
    appear twice, others not at all."""
    mixed = mixed_documents(mix_sources(docs, SOURCE_WEIGHTS))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's shard and its place there."""
    return shard_by_bytes(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), job_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
