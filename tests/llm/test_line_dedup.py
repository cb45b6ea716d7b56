from collections import defaultdict
from random import Random

import pytest

from tallyhouse.llm.line_dedup import LineDedupConfig, remove_similar_lines
from tallyhouse.llm.queries import deduplicated_lines
from tallyhouse.session import BROADCAST_ROWS
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    apply_random_edits,
    meets_jaccard_threshold,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, data_dir, load_rows


def brute_force_line_dedup(texts, threshold_percent):
    seen_by_size = defaultdict(set)
    for text in texts:
        kept_lines, removed_indices = [], []
        for index, line in enumerate(text.split("\n")):
            words = frozenset(split_words(line.lower()))
            sizes = range(
                len(words) * threshold_percent // 100,
                len(words) * 100 // threshold_percent + 1,
            )
            if any(
                meets_jaccard_threshold(words, other, threshold_percent)
                for size in sizes
                for other in seen_by_size.get(size, ())
            ):
                removed_indices.append(index)
            else:
                kept_lines.append(line)
            seen_by_size[len(words)].add(words)
        yield "\n".join(kept_lines), removed_indices


@pytest.mark.parametrize(
    ("percent", "tuning"),
    [(80, {}), (60, {"counter_bits": 12, "block_postings": 8, "block_lines": 8})],
)
def test_removed_lines_match_brute_force(spark, configure, percent, tuning):
    configure({BROADCAST_ROWS: 0} if tuning else {})
    rng = Random(percent)
    base_lines = [
        generate_text(rng, size)
        for size in (1, 2, 4, 5, 9, 20, 35, 66, 75, 90, 200, 230, 600, 1500, 4000)
    ]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, 1 + len(base) // 25))
        for base in base_lines
        for _ in range(30)
    ]
    lines += [
        " ".join(rng.choices("abcdefghiJ", k=rng.randint(0, 9))) for _ in range(300)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result_df = remove_similar_lines(
        create_documents_df(spark, make_document_rows(texts)),
        LineDedupConfig(percent / 100, **tuning),
    )
    assert [
        (row.text, row.removed_lines) for row in sorted(result_df.collect())
    ] == list(brute_force_line_dedup(texts, percent))


def test_handles_edge_case_rows(spark):
    long_line = generate_text(Random(1), 40_000)
    cases = [
        (1, "a b c d\n\n \nA B C D E\nf", "a b c d\n\n \nf"),
        (2, "a b c d e g\nf", ""),
        (3, None, None),
        (4, "", ""),
        (5, "p q\nq p p\n", "p q\n"),
        (5, "p q\nq p p\n", "p q\n"),
        (6, f"{long_line}\n{long_line} more", long_line),
        (None, "last\np q", "last"),
    ]
    rows = [(doc_id, text, None, None) for doc_id, text, _ in cases]
    result_df = remove_similar_lines(
        with_conflicting_columns(create_documents_df(spark, rows), "removed_lines")
    ).drop("removed_lines")
    assert_rows_equal(
        result_df,
        [
            (doc_id, expected_text, None, None, *CONFLICTING_COLUMN_NAMES)
            for doc_id, _, expected_text in cases
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(create_documents_df(spark, [])).collect() == []


def test_generated_documents(spark):
    actual = sorted(deduplicated_lines(spark, data_dir("sf0.001")).collect())
    texts = [doc.text for doc in load_rows(data_dir("sf0.001"), "documents")]
    assert [(row.text, row.removed_lines) for row in actual] == list(
        brute_force_line_dedup(texts, 80)
    )


def test_many_near_duplicates_of_one_line_match_brute_force(spark):
    rng = Random(9)
    line = generate_text(rng, 25)
    texts = [
        "\n".join(apply_random_edits(rng, line, rng.randint(1, 5)) for _ in range(3))
        for _ in range(100)
    ]
    deduplicated_df = remove_similar_lines(
        create_documents_df(spark, make_document_rows(texts)),
        LineDedupConfig(counter_bits=12, block_lines=32),
    )
    actual = [
        (row.text, row.removed_lines)
        for row in deduplicated_df.orderBy("doc_id").collect()
    ]
    assert actual == list(brute_force_line_dedup(texts, 80))
