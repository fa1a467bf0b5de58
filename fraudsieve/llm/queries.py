"""Queries that run each operator with production settings on the full tables of a data directory.

The directory contains the Parquet tables ``documents`` (``doc_id, text, lang, source``), ``labels``
(``doc_id, toxic``), ``benchmark`` (``item_id, text``) and ``pages`` (``page_id, url, html``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    xxhash64,
)

from fraudsieve.llm.columns import text_bytes
from fraudsieve.llm.decontamination import find_contamination
from fraudsieve.llm.html_extraction import extract_main_text
from fraudsieve.llm.language import fit_language_model, identify_language
from fraudsieve.llm.line_dedup import remove_repeated_lines
from fraudsieve.llm.mixing import assign_cyclic_weights, plan_mix
from fraudsieve.llm.quality import BASE_RULES, assess_quality
from fraudsieve.llm.sharding import assign_shards
from fraudsieve.llm.simhash import group_near_duplicates
from fraudsieve.llm.token_shards import write_token_shards
from fraudsieve.llm.tokenizing import TextEncoder
from fraudsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from fraudsieve.operators.joins import lookup_join
from fraudsieve.sources.workspace import scratch_folder

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping first occurrences, and report the lines removed."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).drop("removed_spans")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the 25% ``held_out`` split are not trained on."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _is_in_fold(2, of=4)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    labels = train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity_model(
        lookup_join(docs, labels, "doc_id", "doc_id", hot_keys=()), docs
    )
    prediction = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        prediction,
        "evidence",
        "terms",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5x the corpus size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``write_and_checksum_tokens`` on all documents."""
    return write_and_checksum_tokens(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's main counts, with flags for failing a base rule and passing all rules."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(_read_texts(spark, data_dir)).select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "broken_rules",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% ``held_out`` split is excluded from training."""
    is_held_out = _is_in_fold(0, of=5)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = identify_language(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts adjacent."""
    text = coalesce("text", lit(""))
    records = _read_texts(spark, data_dir).select(
        "doc_id",
        (text_bytes(text) + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(records, SHARDS, key="text_hash", size="size").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def write_and_checksum_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, and read back ``doc_id, start, n_tokens, ids_crc32`` for each row.

    ``path`` defaults to a new scratch directory, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoder = TextEncoder(os.path.join(tokenizer_dir, TOKENIZER_FILE))
    path = path or scratch_folder(docs.sparkSession, "tokens")
    tokenized_docs = write_token_shards(docs, path, encoder, EOS_TOKEN_ID).documents()
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the id string's CRC32, for portability. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
