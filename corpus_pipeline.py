"""Pipeline that turns raw documents into a sharded training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and returns the input for the next stage with the schema
unchanged; the last stage adds ``shard`` and ``slot``. See each operator's docstring for how it
handles null, empty and duplicate rows. An empty input stays empty through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.jaccard_join import drop_similar
from shelfcast.llm.language_id import filter_known_languages, train_language_model
from shelfcast.llm.mixing import resample
from shelfcast.llm.queries import N_SHARDS, fit_language_mixture, read_table
from shelfcast.llm.sharding import shard_documents
from shelfcast.scratch import keeps_only_result


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the corpus labels and drop documents in unknown languages."""
    return filter_known_languages(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_similar(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to reach each language's target share of tokens."""
    return resample(docs, fit_language_mixture(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot, balancing the shards by size in bytes."""
    return shard_documents(docs, N_SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@keeps_only_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = keeps_only_result(stage)(docs.sparkSession, docs, sf_dir)
    return final_stage(docs.sparkSession, docs, sf_dir)
