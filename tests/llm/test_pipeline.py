from collections import Counter
from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    apply_random_edits,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, data_dir


def write_corpus(spark, output_path, rows, benchmark_texts):
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{output_path}/documents.parquet"
    )
    pq.write_table(
        create_arrow_table("item_id bigint, text string", enumerate(benchmark_texts)),
        f"{output_path}/benchmark.parquet",
    )
    return str(output_path)


def test_removes_only_low_quality_duplicate_and_contaminated_documents(spark, tmp_path):
    rng = Random(1)
    clean_texts = [generate_text(rng, 200) for _ in range(40)]
    benchmark_text = generate_text(rng, 30)
    low_quality_texts = [
        "too short",
        generate_text(rng, 200).replace(" ", "$$$ "),
        "again and " * 100,
    ]
    rejected_texts = [
        *low_quality_texts,
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
        f"{generate_text(rng, 150)} {benchmark_text}",
    ]
    # Use a single source so that the mixing stage samples each document exactly once.
    edge_case_rows = [(*row[:3], "web") for row in make_edge_case_documents()]
    result_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark,
            tmp_path,
            make_document_rows(clean_texts + rejected_texts) + edge_case_rows,
            [benchmark_text],
        ),
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CONFLICTING_COLUMN_NAMES,
        "shard",
        "slot",
    ]
    assert Counter(row.text for row in result_df.collect()) == Counter(
        clean_texts + [edge_case_rows[index][1] for index in (3, 4, 6, 8)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_generated_documents_are_mixed_and_fill_all_shards(spark):
    rows = corpus_pipeline.run(spark, data_dir("sf0.01")).collect()
    assert 1 < max(Counter(row.doc_id for row in rows).values()) <= 3
    assert len({row.text for row in rows}) == len(
        {(row.doc_id, row.shard) for row in rows}
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {row.shard for row in rows} == set(range(24))
