"""Queries that run each operator with its production settings on a full table from an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.chat import render_perspectives
from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.expressions import sanitize_text, word_count
from tallyhouse.llm.frames import read_corpus_table
from tallyhouse.llm.line_dedup import remove_similar_lines
from tallyhouse.llm.markov import RandomnessModel, bootstrap_samples
from tallyhouse.llm.mixing import MixConfig, cyclic_weights, plan_mix
from tallyhouse.llm.near_duplicates import link_documents
from tallyhouse.llm.page_labels import is_low_quality_page
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    SecretScanConfig,
    find_secrets,
)
from tallyhouse.llm.sharding import assign_shards, record_bytes
from tallyhouse.llm.token_counts import length_histogram
from tallyhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.sources.scratch import materialize

NUM_SHARDS = 24
SOURCE_MIX = MixConfig(cyclic_weights([1, 2, 3]), volume=1.0, max_repeats=3)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and its group's outlier bounds."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, input_dir, "documents"), carry=["doc_id"]
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document without the lines that share 80% of their words with an earlier line in the corpus."""
    cleaned = remove_similar_lines(
        read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", size("removed_lines").cast("bigint"))


def shard_placements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shard and slot, co-locating identical texts and balancing shards by bytes."""
    docs = read_corpus_table(spark, input_dir, "documents")
    derived_columns = {
        "size": record_bytes(),
        "text_crc32": crc32(coalesce("text", lit(""))),
    }
    assigned = assign_shards(
        docs.withColumns(derived_columns),
        NUM_SHARDS,
        carry=["doc_id", *derived_columns],
    )
    # Balancing by bytes does not guarantee stable assignments when a shard is added.
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id",
        *derived_columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def token_length_histogram(
    spark: SparkSession, input_dir: str, *, tokenizer: str = ""
) -> DataFrame:
    """Return a histogram of document token counts, with the totals, quantile and truncated total at each length."""
    return length_histogram(
        read_corpus_table(spark, input_dir, "documents"), Vocabulary.read(tokenizer)
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of copies and words sampled from each document, with its source's size and target."""
    docs = read_corpus_table(spark, input_dir, "documents")
    word_counts = materialize(
        docs.select(
            "doc_id", "source", word_count(sanitize_text("text")).alias("words")
        )
    )
    mix_plan = plan_mix(word_counts, SOURCE_MIX._replace(size=col("words")))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def chat_perspectives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each conversation once per participant as the assistant, with the spans to train on."""
    return render_perspectives(read_corpus_table(spark, input_dir, "conversations"))


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, by rule or else by the quality of pages with its path template."""
    return classify_urls(
        read_corpus_table(spark, input_dir, "pages"),
        is_low_quality_page(),
        URL_RULES,
        carry=["page_id"],
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using five-word shingles and a similarity threshold of 0.8."""
    return link_documents(read_corpus_table(spark, input_dir, "documents"))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return whether each document contains benchmark text, with the matching items and their positions."""
    docs, benchmark = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    docs_with_leaks = find_leaks(docs.select("doc_id", "text"), benchmark)
    return docs_with_leaks.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's secrets: counts and a digest of known-pattern matches, and the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    return find_secrets(
        docs,
        RandomnessModel.train(bootstrap_samples(docs)),
        SecretScanConfig(whole_matches=True),
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*KNOWN_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )
