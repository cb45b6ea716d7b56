"""Tests for secret detection. All keys, tokens and passwords in this file are synthetic."""

import re
from hashlib import sha256
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.markov import RandomnessModel, bootstrap_samples
from tallyhouse.llm.queries import secret_findings
from tallyhouse.llm.secret_scan import RANDOM_KIND, find_secrets
from tests.llm.corpus import (
    assert_no_python_udfs,
    create_documents_df,
    read_generated_table,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_expected_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    docs_df = create_documents_df(
        spark,
        make_document_rows([generate_text(rng, 50) for _ in range(400)])
        + make_edge_case_documents(),
    )
    return RandomnessModel.train(
        bootstrap_samples(with_conflicting_columns(docs_df, "draw"), max_texts=300)
    )


def test_known_secret_formats_match_reference_regexes(spark, model):
    rng = Random(2)
    fragments = ["Token", "api_KEY", "secret", ": ", "=", " = '", '"', " ", "\n", "🙂"]
    fragments += ["AKIA", "ABC1234", "0123abcd", "xyz."]
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(300)]
    texts += ["token: secret: abcdefghijklmnop", "é 0123456789abcdef " * 20_000]
    result_df = find_secrets(
        with_conflicting_columns(
            create_documents_df(
                spark, make_document_rows(texts) + make_edge_case_documents()
            ),
            "secrets",
        ),
        model,
    )
    assert_no_python_udfs(result_df)
    rows = result_df.collect()
    assert len(rows) == len(texts) + len(make_edge_case_documents())
    assert {secret.kind for row in rows for secret in row.secrets} == {
        "assign",
        "access",
        "hex",
        RANDOM_KIND,
    }
    for row in rows:
        assert [
            tuple(secret) for secret in row.secrets if secret.kind != RANDOM_KIND
        ] == find_expected_spans(row.text)


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = Random(3)
    alphabets = [
        ascii_letters + digits,
        ascii_uppercase + digits,
        ascii_letters + digits + "+/",
        "0123456789abcdef",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 60)))
        for _ in range(300)
    ]
    phrases = [generate_text(rng, 8).replace("é", "") for _ in range(100)]
    identifiers = [
        name
        for p in phrases
        for name in (
            p.replace(" ", "_"),
            p.title().replace(" ", ""),
            p.replace(" ", "/"),
        )
    ]
    rows = find_secrets(
        create_documents_df(
            spark, make_document_rows([f"é {value}." for value in keys + identifiers])
        ),
        model,
    ).collect()
    flagged = {
        row.text[secret.start : secret.end]
        for row in rows
        for secret in row.secrets
        if secret.kind == RANDOM_KIND
    }
    assert len(flagged & set(keys)) >= 0.98 * len(keys)
    assert len(flagged - set(keys)) <= 0.01 * len(identifiers)


def test_detects_short_keys_without_a_keyword(spark, model):
    rng = Random(4)
    lengths = [*range(12, 20)] * 25
    keys = [
        "".join(rng.choices(ascii_letters + digits, k=length)) for length in lengths
    ]
    phrases = [(generate_text(rng, 12).replace("é", ""), length) for length in lengths]
    identifiers = [
        name[:n]
        for p, n in phrases
        for name in (p.replace(" ", "_"), p.title().replace(" ", ""))
    ]
    rows = find_secrets(
        create_documents_df(
            spark,
            make_document_rows([f"Bearer {value}." for value in keys + identifiers]),
        ),
        model,
    ).collect()
    flagged = {
        row.text[secret.start : secret.end]
        for row in rows
        for secret in row.secrets
        if secret.kind == RANDOM_KIND
    }
    assert len(flagged & set(keys)) >= 0.98 * len(keys)
    assert len(flagged - set(keys)) <= 0.01 * len(identifiers)


@pytest.mark.parametrize(("bits", "shortest"), [(0.5, 20), (0.625, 16), (1.0, 12)])
def test_short_candidates_require_same_total_score_as_long_ones(
    spark, model, bits, shortest
):
    uniform_model = RandomnessModel((bits,) * len(model.log_ratios))
    rows = find_secrets(
        create_documents_df(
            spark, make_document_rows(["x" * length for length in range(25)])
        ),
        uniform_model,
    ).collect()
    assert sorted(len(row.text) for row in rows if row.secrets) == list(
        range(shortest, 25)
    )


def test_model_scores_zero_without_valid_training_samples(spark):
    samples_df = create_df(
        spark, "sample string, is_random boolean", [(None, True), ("abc", None)]
    )
    untrained_model = RandomnessModel.train(
        samples_df.union(bootstrap_samples(create_documents_df(spark, [])))
    )
    assert spark.range(1).select(untrained_model.score(lit("x9Q"))).first()[0] == 0
    assert find_secrets(create_documents_df(spark, []), untrained_model).collect() == []


def test_assignment_findings_start_at_the_keyword(spark, tmp_path):
    rng = Random(5)
    fragments = [
        "Token",
        "apiKEY",
        "PASSWD",
        "\u017fecret",
        "to\u212aen",
        ": ",
        "=",
        " = '",
        '"',
        "\t",
        "\r\n",
        "\0",
    ]
    fragments += [
        "🙂",
        "e\u0301",
        "\u2028",
        "\u0130",
        "AKIA",
        "akia",
        "ABC1234",
        "0123abcd",
        "0123456789",
        "xyz.",
    ]
    texts = [
        "🙂 Token = '0123456789abcdef' secret=short",
        None,
        "",
        "AKIA" + "Z" * 13,
        "AKIA" + "Z" * 14,
    ]
    texts += [
        "".join(rng.choices(fragments, k=length)) for length in [150] * 200 + [100_000]
    ]
    create_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert rows[0].base_sha256 == sha256(b"assign:2:27,hex:11:27").hexdigest()
    for row, text in zip(rows, texts, strict=True):
        spans = find_expected_spans(text, whole_matches=True)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == formatted_spans
        )


def test_findings_match_reference_on_generated_documents(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in read_generated_table("documents")}
    for row in secret_findings(spark, data_dir("sf0.01")).collect():
        spans = find_expected_spans(texts[row.doc_id], whole_matches=True)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == sha256(formatted_spans.encode()).hexdigest()
        assert re.sub(rf",{RANDOM_KIND}:\d+:\d+", "", row.spans) == formatted_spans
