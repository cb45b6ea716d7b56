"""Business rules for transfers between two accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null, multiply_amount
from tallyhouse.functions.text import format_template
from tallyhouse.plans import ledger
from tallyhouse.plans.payments.bank import Bank
from tallyhouse.plans.payments.funds import (
    build_daily_limit_leg,
    build_balance_leg,
    explode_legs,
)
from tallyhouse.plans.payments.rules import (
    ValidationRule,
    passes_all_rules,
    build_account_status_rules,
    apply_rules,
)
from tallyhouse.policy import BASE_CURRENCY

_REQUEST_COLUMNS = (
    "requested_at",
    "from_account_number",
    "to_account_number",
    "amount",
    "currency",
    "description",
)


def screen_transfers(requests: DataFrame, bank: Bank) -> DataFrame:
    """Enrich each transfer with the fields that do not depend on other requests.

    Adds the `sender` and `receiver` structs, `base_rate`, `amount_kzt`, `credited` and `booked_kzt`
    (the sender's outflow already recorded in the ledger for the request date).
    """
    transfers = ledger.deduplicate_requests(requests, "transfer", *_REQUEST_COLUMNS)
    parties = bank.parties()
    transfers = ledger.look_up_account(
        transfers, parties, "from_account_number", "sender"
    )
    transfers = ledger.look_up_account(
        transfers, parties, "to_account_number", "receiver"
    )
    transfers = bank.rates.with_conversion(
        transfers, col("currency"), col("receiver.currency"), "requested_at"
    )
    daily_outflows = ledger.aggregate_daily_outflows(
        ledger.filter_to_request_date_range(bank.transfers, requests)
    )
    join_condition = expr(
        "account_id = sender.account_id AND transfer_date = to_date(requested_at)"
    )
    amount = col("amount")
    pair_rate = when(isnotnull("sender.currency"), col("pair_rate"))
    return transfers.join(daily_outflows, join_condition, "left").select(
        "request_id",
        *_REQUEST_COLUMNS,
        "sender",
        "receiver",
        "base_rate",
        multiply_amount(amount, col("base_rate"), 20).alias("amount_kzt"),
        multiply_amount(amount, pair_rate, 24).alias("credited"),
        zero_if_null("outflow_kzt").alias("booked_kzt"),
    )


def legs(screened: DataFrame) -> DataFrame:
    """Build the balance and daily limit legs for each transfer that passes validation.

    A transfer with a missing exchange rate has zero deltas. Its balance and limit are still checked,
    because those rejections take precedence.
    """
    is_convertible = isnotnull("amount_kzt") & isnotnull("credited")
    sender_id = col("sender.account_id")
    return explode_legs(
        screened.filter(passes_all_rules(_build_validation_rules())),
        build_balance_leg(
            sender_id,
            when(is_convertible, -col("amount")),
            expr("sender.balance - amount"),
        ),
        build_daily_limit_leg(
            sender_id,
            when(is_convertible, -col("amount_kzt")),
            expr("sender.daily_limit_kzt - booked_kzt - amount_kzt"),
        ),
        build_balance_leg(
            col("receiver.account_id"), when(is_convertible, col("credited"))
        ),
    )


def evaluate_independently(screened: DataFrame) -> DataFrame:
    """Add `code` and `message` to each transfer, ignoring the effects of other requests."""
    return _apply_transfer_rules(screened, col("sender.balance"), col("booked_kzt"))


def judge_in_order(screened: DataFrame, prior_totals: DataFrame) -> DataFrame:
    """Add `code`, `message` and the resulting `sender_balance` using the output of `funds.compute_prior_totals`.

    The balance and the converted amounts are null for a rejected transfer.
    """
    balance = col("sender.balance") + zero_if_null("balance_moved")
    limit_used = col("booked_kzt") + zero_if_null("allowance_used")
    evaluated = _apply_transfer_rules(
        screened.join(prior_totals, "request_id", "left"), balance, limit_used
    )
    self_transfer_credit = zero_if_null(
        when(expr("sender.account_id = receiver.account_id"), col("credited"))
    )
    is_accepted = col("success")
    return evaluated.withColumns(
        {
            "sender_balance": when(
                is_accepted, balance - col("amount") + self_transfer_credit
            ).cast(TOTAL_TYPE),
            "amount_kzt": when(is_accepted, col("amount_kzt")),
            "credited": when(is_accepted, col("credited")),
        }
    )


def _build_validation_rules() -> list[ValidationRule]:
    return [
        ValidationRule(
            "BADAM",
            expr("amount IS NULL OR amount <= 0"),
            "The amount must be positive",
        ),
        *build_account_status_rules("sender", "receiver"),
        ValidationRule(
            "CURMM",
            expr("currency != sender.currency"),
            "The sender's account holds another currency",
        ),
    ]


def _apply_transfer_rules(
    screened: DataFrame, balance: Column, limit_used: Column
) -> DataFrame:
    daily_limit = col("sender.daily_limit_kzt")
    missing_rate_template = "No rate from %s to %s"
    rules = [
        *_build_validation_rules(),
        ValidationRule(
            "INSUB",
            balance < col("amount"),
            format_template("A balance of %s cannot cover %s", balance, "amount"),
        ),
        ValidationRule(
            "EXCNF",
            isnull("amount_kzt"),
            format_template(missing_rate_template, "currency", lit(BASE_CURRENCY)),
        ),
        ValidationRule(
            "LIMEX",
            limit_used + col("amount_kzt") > daily_limit,
            format_template(
                "%s on top of %s sent that day passes the limit of %s",
                "amount_kzt",
                limit_used,
                daily_limit,
            ),
        ),
        ValidationRule(
            "EXCNF",
            isnull("credited"),
            format_template(
                missing_rate_template, "sender.currency", "receiver.currency"
            ),
        ),
    ]
    success_message = format_template(
        "Sent %s %s, credited %s %s",
        "amount",
        "currency",
        "credited",
        "receiver.currency",
    )
    return apply_rules(screened, rules, success_message)
