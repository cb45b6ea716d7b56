"""Synthetic corpora and simple reference implementations for testing the corpus operators."""

import re
from collections.abc import Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, create_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = (
    "an",
    "ber",
    "cho",
    "de",
    "el",
    "fa",
    "gin",
    "ho",
    "is",
    "ju",
    "ka",
    "lo",
    "mé",
    "nor",
    "op",
    "tri",
)
# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "group",
    "size",
    "count",
    "digest",
    "item",
    "member",
    "lines",
    "KEPT",
    "a.b",
    "odd`name",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply random edits to the text, each deleting a word or replacing it with one or two new words."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_text(
            rng, rng.randint(len(words) == 1, 2)
        ).split()
    return " ".join(words)


def meets_jaccard_threshold(left: set, right: set, threshold_percent: int = 80) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def make_document_rows(
    texts: Sequence[str | None], lang: str = "xx", source: str = "web"
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, duplicate rows and duplicate IDs."""
    rng = Random(7)
    duplicate_text = generate_text(rng, 70)
    null_id_text = generate_text(rng, 60)
    return [
        (9001, None, "xx", "web"),
        (9002, "", "xx", "web"),
        (9003, " \t\r\n\x0b\x0c\n", None, "web"),
        (9004, "\n".join(generate_text(rng, 3000) for _ in range(10)), "xx", None),
        (9005, duplicate_text, "xx", "web"),
        (9005, duplicate_text, "xx", "web"),
        (9005, generate_text(rng, 80), "xx", "web"),
        (None, duplicate_text, None, None),
        (None, null_id_text, "xx", "web"),
        (None, null_id_text, "xx", "web"),
        (None, None, None, None),
        (9006, "🙂 no\u00a0break 中文 " + "x" * 5000, "xx", "🙂"),
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_df(spark, SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)),
    )


def read_generated_table(table: str) -> list[dict]:
    return pq.read_table(f"{data_dir('sf0.01')}/{table}.parquet").to_pylist()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
