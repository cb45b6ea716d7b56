"""Exact token statistics from a histogram of encoded lengths.

Each text is tokenized once and only its length is shuffled. A corpus of T tokens has fewer than sqrt(2T)
distinct lengths, and suffix sums over them give every statistic without another pass.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, lit, when

from tallyhouse.llm.expressions import sanitize_text
from tallyhouse.llm.kernels.arrays import slice_by_text_bytes
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.operators.ordered import descending, earlier, running_sum
from tallyhouse.sources.scratch import materialize


def token_count(text: str, vocabulary: Vocabulary) -> Column:
    """Return the token count of the full text, or 0 for null. Special tokens are encoded as ordinary text."""

    @arrow_udf("bigint")
    def encoded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = vocabulary.counter()
        for texts in batches:
            lengths = [
                count_tokens(text)
                for chunk in slice_by_text_bytes(texts)
                for text in texts[chunk].to_pylist()
            ]
            yield pa.array(lengths, pa.int64())

    return encoded_length(sanitize_text(text))


def length_histogram(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Return one row per distinct encoded length `n_tokens`, with its `n_docs` and these cumulative statistics:

    * `docs_at_least`, `tokens_at_least`: totals over documents of this length or longer. At the minimum
      length they equal the corpus totals.
    * `quantile`: the fraction of documents of this length or shorter.
    * `truncated_tokens`: the tokens remaining if every document is truncated to this length.

    Null and empty texts have length 0, long texts are encoded in full, and duplicate rows are all counted.
    Other columns are ignored, and empty input gives empty output.
    """
    lengths = docs.select(token_count(text, vocabulary).alias("n_tokens"))
    counts = materialize(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    corpus_docs, corpus_tokens = counts.agg(
        F.sum("n_docs"), F.sum(_total_tokens())
    ).first()
    suffix_sums = earlier(
        counts,
        [],
        [descending("n_tokens")],
        docs=running_sum("n_docs"),
        tokens=running_sum(_total_tokens()),
    )
    return suffix_sums.select(
        "n_tokens",
        "n_docs",
        (col("docs") + col("n_docs")).alias("docs_at_least"),
        (col("tokens") + _total_tokens()).alias("tokens_at_least"),
        ((lit(corpus_docs) - col("docs")) / lit(corpus_docs)).alias("quantile"),
        (lit(corpus_tokens) - col("tokens") + col("docs") * col("n_tokens")).alias(
            "truncated_tokens"
        ),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, for each probability (`share`), the smallest `n_tokens` covering that fraction of the documents."""
    exploded = histogram.withColumn(
        "share", explode(lit([float(probability) for probability in probabilities]))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `tokens_kept` and `tokens_lost` when truncating documents to each `context_limit`."""

    def total_over_limit(suffix_sum_col: str) -> Column:
        return F.max(
            when(col("n_tokens") > col("context_limit"), col(suffix_sum_col)).otherwise(
                0
            )
        )

    tokens_lost = total_over_limit("tokens_at_least") - total_over_limit(
        "docs_at_least"
    ) * col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    return exploded.groupBy("context_limit").agg(
        total_over_limit("docs_at_least").alias("docs_cut"),
        (F.max("tokens_at_least") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def _total_tokens() -> Column:
    return col("n_tokens") * col("n_docs")
