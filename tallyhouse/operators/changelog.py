"""Determine which changes in a log of interleaved transactions took effect, and in what order.

A log has the columns `seq`, `txn_id`, `op` and `savepoint_name`, the key of the changed row and
`new_row`, a struct of its values after an insert or update. `seq` is unique.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, struct, when

from tallyhouse.functions.conditions import first_matching_label
from tallyhouse.operators.joins import per_key
from tallyhouse.operators.ordered import (
    descending,
    earlier,
    with_previous_row,
    running_max,
    running_min,
)
from tallyhouse.sources.merge import DELETED_COLUMN, Merge
from tallyhouse.sources.scratch import materialize

ROW_OPERATIONS = ("insert", "update", "delete")


def is_row_change(key: str) -> Column:
    """Return whether a log record is a row change rather than a transaction control statement."""
    return col("op").isin(*ROW_OPERATIONS) & col(key).isNotNull()


def transaction_ends(log: DataFrame) -> DataFrame:
    """Return each finished transaction's `end_seq` (its first commit or rollback) and `committed` flag."""
    is_commit = col("op") == "commit"
    txn_ends = per_key(
        log.filter(is_commit | (col("op") == "rollback")),
        ["txn_id"],
        F.min("seq").alias("end_seq"),
        F.min(when(is_commit, col("seq"))).alias("commit_seq"),
    )
    return txn_ends.select(
        "txn_id", "end_seq", expr("end_seq <=> commit_seq").alias("committed")
    )


def classify_changes(log: DataFrame, key: str) -> DataFrame:
    """Return the row changes with their transaction's `end_seq` and their outcome (`fate`).

    The outcome is the first that applies of `after_end`, `undone`, `committed`, `rolled_back` and `open`.
    A change is undone if a later `rollback_to` targets a savepoint set before it. This is computed as a
    running minimum in reverse order, which avoids joining a long transaction's changes to its savepoints.
    """
    seq, end_seq = col("seq"), col("end_seq")
    events = log.filter(is_row_change(key)).unionByName(
        _resolve_savepoints(log), allowMissingColumns=True
    )
    events = materialize(events.join(transaction_ends(log), "txn_id", "left"))
    rollback_target = when(end_seq.isNull() | (seq < end_seq), col("returns_to"))
    with_rollbacks = earlier(
        events,
        ["txn_id"],
        [descending("seq")],
        undone_from=running_min(rollback_target),
    )
    outcome = first_matching_label(
        {
            "after_end": seq > end_seq,
            "undone": col("undone_from") < seq,
            "committed": col("committed"),
            "rolled_back": end_seq.isNotNull(),
            "open": lit(True),
        }
    )
    return with_rollbacks.filter(is_row_change(key)).select(
        *log.columns, "end_seq", outcome.alias("fate")
    )


def committed_changes(log: DataFrame, key: str) -> DataFrame:
    """Return the committed changes, which apply in (`commit_seq`, `seq`) order."""
    changes = classify_changes(log, key).filter(col("fate") == "committed")
    return changes.drop("fate").withColumnRenamed("end_seq", "commit_seq")


def compute_net_changes(table: DataFrame, changes: DataFrame, key: str) -> Merge:
    """Collapse committed changes into a merge that applies only the latest change per key.

    Inserts and updates both upsert the columns of `new_row`. A row's other columns are preserved unless
    one of the changes deleted it. `commit_seq` and `last_seq` identify the change that last wrote a row.
    """
    latest_changes = materialize(
        changes.groupBy(key).agg(
            F.max(struct("commit_seq", "seq", "op", "new_row")).alias("_last"),
            bool_or(col("op") == "delete").alias("_was_deleted"),
        )
    )
    columns = {
        **{name: when(~col("_was_deleted"), col(name)) for name in table.columns},
        **{
            name: col("_last.new_row")[name]
            for name in changes.schema["new_row"].dataType.names
        },
        key: col(key),
        "commit_seq": col("_last.commit_seq"),
        "last_seq": col("_last.seq"),
        DELETED_COLUMN: col("_last.op") == "delete",
    }
    # Semi-joining to the changed keys first lets Spark avoid shuffling a large table for a few changes.
    changed_rows = latest_changes.join(
        table.join(latest_changes, key, "left_semi"), key, "left"
    )
    return Merge(
        changed_rows.select(*(value.alias(name) for name, value in columns.items())),
        [key],
    )


def with_row_history(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add before and after images to each committed change as structs `old` and `new`; null if the row is absent.

    Deletes of nonexistent rows are no-ops and are dropped.
    """
    fields = changes.schema["new_row"].dataType.names
    after_image = struct(key, *(col("new_row")[name].alias(name) for name in fields))
    initial_rows = table.select(key, struct(key, *fields).alias("_stored"))
    with_images = changes.withColumn("new", when(col("op") != "delete", after_image))
    with_images = materialize(with_images.join(initial_rows, key, "left"))
    with_previous = with_previous_row(
        with_images, [key], ["commit_seq", "seq"], ["new"], "_before"
    )
    before_image = when(col("_before").isNull(), col("_stored")).otherwise(
        col("_before.new")
    )
    return with_previous.select(
        *changes.columns, "new", before_image.alias("old")
    ).filter(col("old").isNotNull() | col("new").isNotNull())


def _resolve_savepoints(log: DataFrame) -> DataFrame:
    """Return each `rollback_to` with `returns_to`, the `seq` of the latest preceding savepoint of that name."""
    savepoint_keys = ["txn_id", "savepoint_name"]
    savepoint_events = (
        log.filter(col("op").isin("savepoint", "rollback_to"))
        .select(*savepoint_keys, "seq", "op")
        .dropna()
    )
    savepoint_seq = when(col("op") == "savepoint", col("seq"))
    resolved = earlier(
        savepoint_events, savepoint_keys, ["seq"], returns_to=running_max(savepoint_seq)
    )
    return resolved.filter("op = 'rollback_to' AND returns_to IS NOT NULL")
