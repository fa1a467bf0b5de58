"""Training data pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns regardless of their names. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.llm.decontamination import decontaminate
from fraudsieve.llm.mixing import assign_cyclic_weights, mix_sources
from fraudsieve.llm.quality import drop_low_quality_documents
from fraudsieve.llm.queries import (
    SOURCE_WEIGHT_CYCLE,
    read_table,
    write_and_checksum_tokens,
)
from fraudsieve.llm.simhash import drop_near_duplicates
from fraudsieve.sources.workspace import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null or empty texts. Long texts pass."""
    return drop_low_quality_documents(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item of the benchmark in ``sf_dir``. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight, with 0 to 2 copies per row."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write and checksum token shards. Duplicates get separate rows; null texts count as empty."""
    return write_and_checksum_tokens(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
