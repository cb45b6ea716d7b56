"""Pipeline that turns raw documents into training shards.

Each stage consumes the full output of the previous one. Every stage preserves its input columns,
and the last also adds `shard` and `slot`. All stages handle nulls in any column, very long texts,
duplicate rows and extra columns of any name, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.frames import read_corpus_table
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.queries import NUM_SHARDS, SOURCE_MIX
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.sources.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the base rules (including null and empty texts) or are outliers for their language and source."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates. Texts without words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample rows so that each source, including null, has its target share of the words."""
    return mix_sources(docs, SOURCE_MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a unique slot. Identical texts share a shard, as do null and empty ones."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
