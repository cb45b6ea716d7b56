import re
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tallyhouse.llm.kernels.qgrams import MatchConfig
from tallyhouse.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    read_generated_table,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def normalise_text(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).strip()


def min_substring_edit_distance(passages, text):
    """Return the minimum edit distance between any of the equal-length passages and any substring, using full DP."""
    code_points = np.array([ord(char) for char in text], int)
    offsets = np.arange(len(text) + 1)
    dp_rows = np.zeros((len(passages), len(text) + 1), int)
    for chars in zip(*passages):
        mismatches = code_points != np.array([[ord(char)] for char in chars])
        dp_rows = np.column_stack(
            (
                dp_rows[:, 0] + 1,
                np.minimum(dp_rows[:, :-1] + mismatches, dp_rows[:, 1:] + 1),
            )
        )
        dp_rows = np.minimum.accumulate(dp_rows - offsets, axis=1) + offsets
    return int(dp_rows.min())


def find_best_match(item, text, match_config):
    item, text = normalise_text(item), normalise_text(text)
    if len(item) < match_config.shortest:
        return 0 if item and f" {item} " in f" {text} " else None
    length = min(len(item), match_config.passage)
    edits = min_substring_edit_distance(
        [item[start : start + length] for start in range(len(item) - length + 1)], text
    )
    return edits if edits <= match_config.budget(length) else None


def add_typos(rng, text, error_rate):
    """Return the text with random synthetic typos."""
    typos = ("", "x", "qz")
    return "".join(
        rng.choice([*typos, c + "y"]) if rng.random() < error_rate else c for c in text
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(MatchConfig(30, 0.2, 8), block_chars=300)],
)
def test_matches_brute_force_alignment(spark, search):
    rng = Random(3)
    items = [generate_text(rng, num_words) for num_words in (2, 5, 8, 13, 25, 40)] + [
        "ab " * 30
    ]
    quotes = [add_typos(rng, rng.choice(items), rng.random() / 4) for _ in range(150)]
    texts = [
        f"{generate_text(rng, rng.randrange(3))} {quote} {generate_text(rng, rng.randrange(3))}"
        for quote in quotes
    ]
    texts += [items[3][:40], items[3][40:]]
    result_df = find_leaks(
        create_documents_df(spark, make_document_rows(texts)),
        create_df(spark, ITEMS_SCHEMA, enumerate(items)),
        search,
    )
    actual = [
        (row.doc_id, leak.item_id, leak.edits)
        for row in result_df.collect()
        for leak in row.leaks
    ]
    distances = [
        (doc_id, item_id, find_best_match(item, text, search.matching))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    assert 30 < len(actual) < 150
    assert_rows_equal(actual, [match for match in distances if match[2] is not None])


def test_partial_quotes_are_found_at_every_offset(spark):
    rng = Random(5)
    item = normalise_text(generate_text(rng, 60))[:140].strip()
    passages = [item[start : start + 80] for start in range(len(item) - 79)]
    # Synthetic typos: four per quote in the first set, then roughly the maximum allowed in the second.
    quotes = [
        "".join("7" if i % 20 == 10 else c for i, c in enumerate(passage))
        for passage in passages
    ]
    quotes += [add_typos(rng, passage, 0.08) for passage in passages]
    texts = [
        f"{generate_text(rng, 4)} {quote} {generate_text(rng, 4)}" for quote in quotes
    ]
    docs_df = create_documents_df(spark, make_document_rows(texts))
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, item)])
    edits_by_doc = {
        row.doc_id: leak.edits
        for row in find_leaks(docs_df, items_df).collect()
        for leak in row.leaks
    }
    assert edits_by_doc.keys() >= set(range(len(passages)))
    assert [edits_by_doc.get(doc_id) for doc_id in range(len(texts))] == [
        find_best_match(item, text, MatchConfig()) for text in texts
    ]
    assert {
        row.doc_id for row in drop_contaminated(docs_df, items_df).collect()
    } == set(range(len(texts))) - edits_by_doc.keys()


def test_short_items_require_exact_whole_word_match(spark):
    # The questions and their variants are synthetic test data.
    items = ["What is 17 + 25?", "中国的首都是哪里？", "what is 17+25", "Ox", "?!"]
    texts = [
        "Q: WHAT is 17+25? A: 42",
        "请问中国的首都是哪里呢",
        "ox",
        "What is 17 + 256?",
        "Somewhat is 17 + 25",
    ]
    texts += ["What is 17 + 26?", "What is 1", "7 + 25", "a box of oxen?!", "", None]
    rows = find_leaks(
        create_documents_df(spark, make_document_rows(texts)).coalesce(1),
        create_df(spark, ITEMS_SCHEMA, enumerate(items)),
    ).collect()
    actual = [
        (row.doc_id, item_id, row.text[start:end], edits)
        for row in rows
        for item_id, start, end, edits in row.leaks
    ]
    arithmetic_matches = [(0, 0, "WHAT is 17+25", 0), (0, 2, "WHAT is 17+25", 0)]
    assert_rows_equal(
        actual, [*arithmetic_matches, (1, 1, "中国的首都是哪里", 0), (2, 3, "ox", 0)]
    )


def test_span_offsets_refer_to_original_text(spark):
    rng = Random(4)
    item = generate_text(rng, 40)
    quote = item.upper().replace(" ", " | ")
    prefix = f"🙂 {generate_text(rng, 250_000)}!\n"
    items_df = create_df(
        spark, ITEMS_SCHEMA, [(None, item), (None, item), (2, None), (3, ""), (4, "an")]
    )
    (row,) = find_leaks(
        create_documents_df(spark, make_document_rows([f"{prefix}{quote}..."])),
        items_df,
    ).collect()
    first_match, *_, last_match = re.finditer(r"(?i)\ban\b", row.text)
    expected_spans = [
        (None, len(prefix), len(prefix) + len(quote), 0),
        (4, first_match.start(), last_match.end(), 0),
    ]
    assert [tuple(leak) for leak in row.leaks] == expected_spans


def test_drops_only_contaminated_rows(spark):
    rows = make_edge_case_documents()
    contaminated_text = rows[4][1]
    clean_df = drop_contaminated(
        with_conflicting_columns(create_documents_df(spark, rows), "leaks"),
        create_df(spark, ITEMS_SCHEMA, [(1, contaminated_text[50:200])]),
    )
    assert_rows_equal(
        clean_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES, "leaks")
            for row in rows
            if row[1] != contaminated_text
        ],
    )


def test_empty_tables(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []),
            create_df(spark, ITEMS_SCHEMA, [(1, "x" * 90)]),
        ).collect()
        == []
    )
    assert_rows_equal(
        drop_contaminated(
            create_documents_df(spark, make_edge_case_documents()),
            create_df(spark, ITEMS_SCHEMA, []),
        ),
        make_edge_case_documents(),
    )


def test_generated_documents(spark):
    items = {
        item["item_id"]: normalise_text(item["text"])
        for item in read_generated_table("benchmark")
    }
    texts = {
        doc["doc_id"]: normalise_text(doc["text"])
        for doc in read_generated_table("documents")
    }
    for row in benchmark_leaks(spark, data_dir("sf0.01")).collect():
        expected_ids = [
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        ]
        assert ([leak.item_id for leak in row.leaks], row.contaminated) == (
            expected_ids,
            bool(expected_ids),
        )
