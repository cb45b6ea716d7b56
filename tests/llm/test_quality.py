import re
from collections import Counter
from math import ceil
from random import Random

import pytest

from tallyhouse.llm import sketches
from tallyhouse.llm.quality import evaluate_quality, filter_by_quality
from tallyhouse.llm.queries import quality_verdicts
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    read_generated_table,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, data_dir, create_df

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_reference_implementation(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices("ab#é \n\t", k=rng.randrange(200))) for _ in range(150)
    ]
    rows = (
        make_document_rows([*texts, "a a a", "a a a a", "ab c d a bc d"])
        + make_edge_case_documents()
    )
    quality_df = evaluate_quality(
        with_conflicting_columns(create_documents_df(spark, rows), "n_words")
    )
    assert_rows_equal(
        quality_df.select("doc_id", *BASE_METRIC_COLUMNS),
        [(row[0], *compute_base_metrics(row[1])) for row in rows],
    )
    assert quality_df.filter("kept AND base_failed").isEmpty()


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    rng = Random(2)

    def generate_table_text():
        return generate_text(rng, 120).replace(" ", "| ")

    baseline_cases = [("prose", "xx", "web")] * 150 + [("table", "xx", "sheets")] * 35
    rare_cases = [
        ("table", "xx", "web"),
        ("table", "xx", "tiny"),
        ("table", None, None),
        ("prose", None, "tiny"),
    ]
    rows = [
        (
            doc_id,
            generate_table_text() if kind == "table" else generate_text(rng, 120),
            lang,
            source,
        )
        for doc_id, (kind, lang, source) in enumerate(rare_cases + baseline_cases)
    ]
    rejected_rows = (
        evaluate_quality(create_documents_df(spark, rows)).filter("NOT kept").collect()
    )
    assert sorted(row.doc_id for row in rejected_rows) == [0, 1, 2]
    assert all("symbols" in row.outliers for row in rejected_rows)


def test_filter_preserves_duplicate_rows_and_extra_columns(spark):
    expected_rows = [
        row
        for row in make_edge_case_documents()
        if not compute_base_metrics(row[1])[-1]
    ]
    assert_rows_equal(
        filter_by_quality(
            with_conflicting_columns(
                create_documents_df(spark, make_edge_case_documents())
            )
        ),
        [row + CONFLICTING_COLUMN_NAMES for row in expected_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    rng = Random(3)
    values = sorted([0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2700)])
    values_df = create_df(
        spark,
        "batch int, value double",
        [(rng.randrange(5), value) for value in [*values, None]],
    )
    probabilities = {"low": 0.05, "middle": 0.5, "high": 0.99}
    estimates = sketches.estimate_quantiles(
        sketches.merge_sketches(
            sketches.build_sketches(values_df, ["batch"], "value"), []
        ),
        [],
        **probabilities
    ).first()
    assert estimates["count"] == len(values)
    for name, probability in probabilities.items():
        assert estimates[name] == pytest.approx(
            values[ceil(probability * len(values)) - 1], rel=0.0051
        )


def test_verdicts_match_labels_on_generated_documents(spark):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, data_dir("sf0.01")).collect()
    }
    for doc in read_generated_table("documents"):
        assert tuple(
            verdicts[doc["doc_id"]][name] for name in BASE_METRIC_COLUMNS
        ) == compute_base_metrics(doc["text"])
    for label in read_generated_table("labels"):
        verdict = verdicts[label["doc_id"]]
        assert verdict.kept == (label["quality"] == 1 and not verdict.base_failed)


def test_letters_capitals_and_symbols_are_counted_in_any_script(spark):
    texts = ["plain words", "Éa\u0301 Жук, 中文!\t#1 <B>\u00a0🙂", "", None]
    quality_df = evaluate_quality(
        create_documents_df(spark, make_document_rows(texts))
    ).orderBy("doc_id")
    counts = quality_df.select(
        "word_chars", "n_letters", "n_capitals", "n_symbols"
    ).collect()
    assert counts == [(10, 10, 0, 0), (17, 9, 3, 3), (0, 0, 0, 0), (0, 0, 0, 0)]
