"""Incrementally merge a change log, which may arrive in batches, into the accounts table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators import changelog
from tallyhouse.operators.joins import union_all, filter_new_keys
from tallyhouse.sources.merge import DELETED_COLUMN, Merge
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

ENDED_TRANSACTIONS_TABLE = "ended_transactions"
OPEN_TRANSACTIONS_TABLE = "open_transaction_rows"
ACCOUNT_COLUMNS = ("account_id", "account_number", "currency", "balance", "is_active")


def merge_log(warehouse: Warehouse, log: DataFrame) -> None:
    """Apply the transactions that commit in this batch, and buffer the rows of open transactions.

    Rows of transactions that ended in an earlier batch are dropped, so replays are idempotent. The
    accounts and state tables are published atomically, so readers never see a partial transaction.
    """
    has_prior_state = warehouse.has(ENDED_TRANSACTIONS_TABLE)
    incoming_df = materialize(
        (
            filter_new_keys(log, warehouse.read(ENDED_TRANSACTIONS_TABLE), "txn_id")
            if has_prior_state
            else log
        ).distinct()
    )
    ended_txns_df = changelog.transaction_ends(incoming_df)
    combined_log_df = incoming_df
    buffer_updates_df = incoming_df.join(ended_txns_df, "txn_id", "left_anti")
    if has_prior_state:
        flushed_df = warehouse.read(OPEN_TRANSACTIONS_TABLE).join(
            ended_txns_df, "txn_id", "left_semi"
        )
        combined_log_df = materialize(incoming_df.unionByName(flushed_df).distinct())
        buffer_updates_df = union_all(
            [buffer_updates_df, flushed_df.withColumn(DELETED_COLUMN, lit(True))]
        )
    changes_df = changelog.committed_changes(combined_log_df, "account_id")
    warehouse.publish(
        append={ENDED_TRANSACTIONS_TABLE: ended_txns_df},
        merge={
            "bank_accounts": changelog.compute_net_changes(
                warehouse.read("bank_accounts"), changes_df, "account_id"
            ),
            OPEN_TRANSACTIONS_TABLE: Merge(buffer_updates_df, ["seq"]),
        },
    )
