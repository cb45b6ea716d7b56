import os
from math import ceil
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.queries import token_length_histogram
from tallyhouse.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tallyhouse.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    create_documents_df,
    read_generated_table,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir


def get_tokenizer_path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def compute_reference_token_counts(texts):
    """Return sorted token counts for the default vocabulary, using `tokenizers` as an independent reference."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return sorted(
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    )


def compute_expected_histogram(lengths):
    for limit in set(lengths):
        tail_lengths = [length for length in lengths if length >= limit]
        cumulative_fraction = sum(length <= limit for length in lengths) / len(lengths)
        yield limit, lengths.count(limit), len(tail_lengths), sum(
            tail_lengths
        ), cumulative_fraction, sum(min(length, limit) for length in lengths)


def test_histogram_quantiles_and_truncation_with_edge_cases(spark):
    rng = Random(1)
    rows = (
        make_document_rows(
            [generate_text(rng, rng.randrange(30)) for _ in range(99)]
            + ["<|endoftext|>"]
        )
        + make_edge_case_documents()
    )
    lengths = compute_reference_token_counts(row[1] for row in rows)
    histogram_df = length_histogram(
        with_conflicting_columns(create_documents_df(spark, rows), "n_tokens"),
        Vocabulary.read(),
    )
    assert_rows_equal(histogram_df, compute_expected_histogram(lengths))
    probabilities = [0.01, 0.5, 0.9, 1.0]
    limits = [0, 7, 1000, 10**10]
    expected_quantiles = [
        (probability, lengths[ceil(probability * len(lengths)) - 1])
        for probability in probabilities
    ]
    assert_rows_equal(length_quantiles(histogram_df, probabilities), expected_quantiles)
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    expected_totals = [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]
    assert_rows_equal(truncated_totals(histogram_df, limits), expected_totals)


@pytest.mark.parametrize("ending", ["", "x"])
def test_token_count_is_exact_for_long_whitespace_runs(ending):
    text = "start" + " \n\n" * 400_000 + ending
    assert [Vocabulary.read().counter()(text)] == compute_reference_token_counts([text])


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_supports_other_tokenizer_file_formats(name):
    count_tokens = Vocabulary.read(get_tokenizer_path(name)).counter()
    assert (count_tokens(""), count_tokens("the red house")) == (0, 3)


def test_empty_input_returns_no_rows(spark):
    assert (
        length_histogram(create_documents_df(spark, []), Vocabulary.read()).collect()
        == []
    )


def test_histogram_matches_reference_on_generated_documents(spark):
    lengths = compute_reference_token_counts(
        doc["text"] for doc in read_generated_table("documents")
    )
    assert_rows_equal(
        token_length_histogram(spark, data_dir("sf0.01")),
        compute_expected_histogram(lengths),
    )
