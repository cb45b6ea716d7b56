"""JSON containment queries on the audit log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tallyhouse.functions import documents
from tallyhouse.functions.conditions import all_matching_labels, any_of
from tallyhouse.sources.snapshot import read_table

Patterns = Mapping[str, Mapping[str, documents.Scalar]]

STANDARD_PATTERNS: Patterns = {
    "paid": {"status": "success"},
    "clean_batch": {"type": "batch_summary", "failed": 0},
}


def audit_json_search(
    spark: SparkSession, input_dir: str, *, patterns: Patterns = STANDARD_PATTERNS
) -> DataFrame:
    """For each named pattern, return the records whose `new_values` contains all of its key-value pairs."""
    matched_df = find_matching_records(
        read_table(spark, input_dir, "audit_log"), patterns
    )
    return matched_df.select(
        "pattern_name", "log_id", "table_name", "record_id", "changed_at"
    )


def audit_json_preview(
    spark: SparkSession, input_dir: str, *, status: str = "success", count: int = 10
) -> DataFrame:
    """Return up to `count` arbitrary records with the given status. The scan stops once the limit is reached."""
    matched_df = find_matching_records(
        read_table(spark, input_dir, "audit_log"), {"preview": {"status": status}}
    )
    return matched_df.select("log_id", lit(status).alias("status"), "new_values").limit(
        count
    )


def find_matching_records(audit_log_df: DataFrame, patterns: Patterns) -> DataFrame:
    """Return one row per record and matching `pattern_name`, using a single scan and parse for all patterns."""
    json_col = col("new_values")
    keys = sorted({key for pattern in patterns.values() for key in pattern})
    candidates_df = audit_log_df.filter(
        any_of(
            documents.may_contain(json_col, pattern) for pattern in patterns.values()
        )
    )
    parsed_df = documents.parse_once(
        candidates_df, "fields", documents.values(json_col, keys)
    )
    matched_names = all_matching_labels(
        {
            name: documents.contains(col("fields"), pattern)
            for name, pattern in patterns.items()
        }
    )
    return parsed_df.select(
        *audit_log_df.columns, explode(matched_names).alias("pattern_name")
    )
