"""Streams that accept or reject payment requests as they arrive. Decisions are final."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.conditions import is_true
from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null, multiply_amount, total
from tallyhouse.operators.joins import filter_new_keys
from tallyhouse.plans import ledger
from tallyhouse.plans.ledger import ACCOUNT_DAY_KEYS
from tallyhouse.plans.payments.bank import Bank
from tallyhouse.plans.payments.booking import book_requests, read_outcomes
from tallyhouse.plans.payments.funds import (
    build_daily_limit_leg,
    explode_legs,
    compute_prior_totals,
)
from tallyhouse.sources.merge import Merge
from tallyhouse.sources.scratch import materialize, scoped
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.replay import DEFAULT_NUM_BATCHES, replay_in_order
from tallyhouse.streaming.sinks import publish_sink

DECISIONS_TABLE = "limit_decisions"
# Total `amount_kzt` per account and day: sent according to the ledger, and approved by the limit check.
DAILY_SENT_TABLE = "sent_per_day"
DAILY_GRANTED_TABLE = "granted_per_day"

# Sentinel for a null limit, so that usage is also tracked for accounts without one.
_UNLIMITED = Decimal(10**35)


def settlement(requests: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Settle and book each micro-batch of transfers against the balances and limits left by the previous one.

    `sent_per_day` is updated incrementally: each batch reads only the ledger rows not yet aggregated into it.
    """
    initial_bank = Bank.read(warehouse)

    def book_batch(batch_df: DataFrame) -> None:
        new_transactions_df = warehouse.read("bank_transactions")
        if warehouse.has(DAILY_SENT_TABLE):
            new_transactions_df = new_transactions_df.filter(
                col("transaction_id") > warehouse.last_id(DAILY_SENT_TABLE)
            )
        increments_df = materialize(
            _aggregate_daily_amounts(
                ledger.filter_limited_transfers(new_transactions_df)
            )
        )
        sent_df = (
            increments_df.union(warehouse.read(DAILY_SENT_TABLE))
            if warehouse.has(DAILY_SENT_TABLE)
            else increments_df
        )
        bank = replace(
            initial_bank, accounts=warehouse.read("bank_accounts"), transfers=sent_df
        ).named_in(batch_df)
        totals_merge = _build_additive_merge(
            warehouse,
            DAILY_SENT_TABLE,
            (
                increments_df
                if warehouse.has(DAILY_SENT_TABLE)
                else _repartition_past_days(increments_df, batch_df)
            ),
        )
        book_requests(
            warehouse,
            batch_df,
            ["transfer"],
            bank,
            ledger_totals={DAILY_SENT_TABLE: totals_merge},
        )

    return publish_sink(requests, warehouse, "settlement", book_batch)


def daily_limit(requests: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Check each transfer against its account's remaining daily limit and append the result to `limit_decisions`.

    Stored decisions are used to deduplicate requests across batches, and `granted_per_day` tracks limit usage.
    """
    initial_bank = Bank.read(warehouse)

    def evaluate_batch(batch_df: DataFrame) -> None:
        new_requests_df = batch_df
        granted_df = initial_bank.transfers.limit(0)
        if warehouse.has(DECISIONS_TABLE):
            new_requests_df = filter_new_keys(
                batch_df, warehouse.read(DECISIONS_TABLE), "request_id"
            )
            granted_df = warehouse.read(DAILY_GRANTED_TABLE)
        bank = replace(
            initial_bank,
            transfers=ledger.filter_to_request_date_range(granted_df, batch_df),
        )
        decisions_df = materialize(
            _evaluate_daily_limits(new_requests_df, bank.named_in(batch_df))
        )
        usage_merge = _build_additive_merge(
            warehouse,
            DAILY_GRANTED_TABLE,
            _aggregate_daily_amounts(decisions_df.filter("accepted")),
        )
        warehouse.publish(
            append={DECISIONS_TABLE: decisions_df},
            merge={DAILY_GRANTED_TABLE: usage_merge},
        )

    return publish_sink(requests, warehouse, DECISIONS_TABLE, evaluate_batch)


@scoped
def stream_settle_transfers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream the request queue, settling transfers and updating the balances, ledger and audit log."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    replay_in_order(warehouse, "payment_requests", settlement, batches)
    return read_outcomes(warehouse, "transfer").select(
        "request_id", "code", "credited", "sender_balance"
    )


def stream_daily_limit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream the request queue, tracking each account's daily usage and rejecting transfers that exceed its limit."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    replay_in_order(warehouse, "payment_requests", daily_limit, batches)
    return warehouse.read(DECISIONS_TABLE).drop("transfer_date")


def _aggregate_daily_amounts(transfers_df: DataFrame) -> DataFrame:
    return (
        transfers_df.dropna(subset="transfer_date")
        .groupBy(*ACCOUNT_DAY_KEYS)
        .agg(total("amount_kzt").alias("amount_kzt"))
    )


def _repartition_past_days(totals_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Put dates before the earliest request in separate partitions, so later merges do not rewrite their files."""
    is_past_day = is_true(
        col("transfer_date")
        < lit(requests.agg(F.min(to_date("requested_at"))).first()[0])
    )
    return totals_df.filter(is_past_day).union(totals_df.filter(~is_past_day))


def _build_additive_merge(
    warehouse: Warehouse, table_name: str, increments_df: DataFrame
) -> Merge:
    """Build a merge that increments the stored totals per account and day, shuffling only the affected date range."""
    if not warehouse.has(table_name):
        return Merge(increments_df, ACCOUNT_DAY_KEYS)
    transfer_date = col("transfer_date")
    in_date_range = transfer_date.between(
        *increments_df.agg(F.min(transfer_date), F.max(transfer_date)).first()
    )
    existing_df = (
        warehouse.read(table_name)
        .filter(in_date_range)
        .join(increments_df, ACCOUNT_DAY_KEYS, "left_semi")
    )
    return Merge(
        _aggregate_daily_amounts(increments_df.union(existing_df)),
        ACCOUNT_DAY_KEYS,
        among=in_date_range,
    )


def _evaluate_daily_limits(requests: DataFrame, bank: Bank) -> DataFrame:
    transfers_df = materialize(
        _convert_to_base_currency(requests, bank).join(
            ledger.aggregate_daily_outflows(bank.transfers), ACCOUNT_DAY_KEYS, "left"
        )
    )
    account_id = col("account_id")
    amount = col("amount_kzt")
    limit = coalesce("daily_limit_kzt", lit(_UNLIMITED))
    limit_leg = build_daily_limit_leg(
        account_id, -amount, limit - zero_if_null("outflow_kzt") - amount
    )
    usage_before = zero_if_null("outflow_kzt") + zero_if_null("allowance_used")
    is_accepted = usage_before + amount <= limit
    usage_after = (
        when(is_accepted, usage_before + amount)
        .otherwise(usage_before)
        .cast(TOTAL_TYPE)
    )
    return transfers_df.join(
        compute_prior_totals(explode_legs(transfers_df, limit_leg)),
        "request_id",
        "left",
    ).select(
        "request_id",
        *ACCOUNT_DAY_KEYS,
        amount,
        is_accepted.alias("accepted"),
        usage_after.alias("used_kzt")
    )


def _convert_to_base_currency(requests: DataFrame, bank: Bank) -> DataFrame:
    """Convert transfers to the base currency, keeping those with a positive amount, a known customer and a rate."""
    transfers_df = ledger.deduplicate_requests(
        requests,
        "transfer",
        "requested_at",
        "from_account_number",
        "amount",
        "currency",
    )
    transfers_df = ledger.look_up_account(
        transfers_df, bank.parties(), "from_account_number", "sender"
    )
    transfers_df = bank.rates.with_base_rate(
        transfers_df, col("currency"), "requested_at"
    )
    return transfers_df.filter(
        "amount > 0 AND sender.has_owner AND base_rate IS NOT NULL"
    ).select(
        "request_id",
        "requested_at",
        "sender.account_id",
        to_date("requested_at").alias("transfer_date"),
        multiply_amount(col("amount"), col("base_rate"), 20).alias("amount_kzt"),
        "sender.daily_limit_kzt",
    )
