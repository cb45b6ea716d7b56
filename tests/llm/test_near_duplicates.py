from itertools import combinations
from random import Random

import pytest

from tallyhouse.llm.forest import LshForest
from tallyhouse.llm.near_duplicates import (
    JaccardJoin,
    drop_near_duplicates,
    link_documents,
)
from tallyhouse.llm.queries import near_duplicate_classes
from tallyhouse.session import BROADCAST_BYTES, BROADCAST_ROWS
from tests.llm import corpus
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    apply_random_edits,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir


def brute_force_near_duplicates(rows):
    def build_shingles(text):
        words = corpus.split_words((text or "").lower())
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        }

    shingle_sets = [build_shingles(row[1]) for row in rows]
    link_counts = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if not shingle_sets[left].isdisjoint(
            shingle_sets[right]
        ) and corpus.meets_jaccard_threshold(shingle_sets[left], shingle_sets[right]):
            link_counts[left] += 1
            link_counts[right] += 1
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    cluster_doc_ids = [
        {rows[member][0] for member in members} - {None} for members in clusters
    ]
    return [
        (row[0], min(doc_ids, default=None), count)
        for row, doc_ids, count in zip(rows, cluster_doc_ids, link_counts)
    ]


def make_overlapping_documents():
    rng = Random(4)
    base_text = generate_text(rng, 150)
    shared_passage = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(120)
    ] + edit_chain
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(80)
    ]
    texts += ["a b c d e f g h", "A b c d e f g h i", "a b", "a  B\n", "b a"]
    rng.shuffle(texts)
    return make_document_rows(texts)


def test_large_clusters_chains_and_shared_passages_match_brute_force(spark, configure):
    configure({BROADCAST_ROWS: 0})
    rows = make_overlapping_documents() + make_edge_case_documents()
    assert_rows_equal(
        link_documents(
            with_conflicting_columns(create_documents_df(spark, rows)),
            JaccardJoin(block_texts=16),
        ),
        brute_force_near_duplicates(rows),
    )


def test_large_cluster_representatives_match_brute_force(spark):
    rows = make_overlapping_documents()
    representative_ids = {
        representative_id
        for _, representative_id, _ in brute_force_near_duplicates(rows)
    }
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows), JaccardJoin(block_texts=16)
    )
    assert_rows_equal(
        deduplicated_df, [row for row in rows if row[0] in representative_ids]
    )


@pytest.mark.parametrize("settings", [{}, {BROADCAST_BYTES: 0}])
def test_keeps_one_row_per_cluster(spark, configure, settings):
    configure(settings)
    rows = [*make_edge_case_documents(), (9002, "", "xx", "web")]
    near_duplicate = (9010, rows[4][1] + " end", "yy", "web")
    # Enough duplicates to saturate the smallest Bloom filter, so that every row passes it.
    duplicates = [(doc_id, *rows[4][1:]) for doc_id in range(9100, 10_000)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, [*rows, near_duplicate, *duplicates])
        )
    )
    assert_rows_equal(
        deduplicated_df,
        [
            row + CONFLICTING_COLUMN_NAMES
            for i, row in enumerate(rows)
            if i not in (5, 7, 9)
        ],
    )


@pytest.mark.parametrize("operator", [link_documents, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


def test_prefix_is_shortened_until_probe_recall_is_sufficient():
    forest = LshForest()
    assert forest.prefix_length({8: 1000}, 0.99) == 8
    assert forest.prefix_length({8: 1000}, 0.8) == 6
    assert forest.prefix_length({8: 990, 4: 10}, 0.8) == 4
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(trees=2).prefix_length({}, 0.5)


def test_generated_documents(spark):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in corpus.read_generated_table("documents")
    ]
    assert_rows_equal(
        near_duplicate_classes(spark, data_dir("sf0.01")),
        brute_force_near_duplicates(rows),
    )
