"""Convert row changes into audit records that can be appended to the audit log."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions import documents
from tallyhouse.operators.mutations import with_defaults
from tallyhouse.operators.ordered import Order, number_rows
from tallyhouse.sources.tables import AUDIT_LOG


def with_audit_columns(
    changes_df: DataFrame,
    key_col: str,
    serializer: Callable[[Column], Column] = documents.write,
) -> DataFrame:
    """Add `record_id`, `action`, `old_values` and `new_values`, derived from the `old` and `new` structs."""
    old, new = col("old"), col("new")
    return changes_df.withColumns(
        {
            "record_id": coalesce(new[key_col], old[key_col]),
            "action": when(new.isNull(), "DELETE")
            .when(old.isNull(), "INSERT")
            .otherwise("UPDATE"),
            "old_values": serializer(old),
            "new_values": serializer(new),
        }
    )


def to_audit_log_rows(
    records_df: DataFrame, table_name: str, order_by: Order, last_log_id: int
) -> DataFrame:
    """Conform records to the audit log schema, assigning sequential ids after `last_log_id` in the given order."""
    numbered_df = number_rows(
        records_df.withColumn("table_name", lit(table_name)),
        order_by,
        "log_id",
        last_log_id,
    )
    return with_defaults(numbered_df, AUDIT_LOG).select(*AUDIT_LOG.columns)
