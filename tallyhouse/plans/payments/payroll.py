"""Business rules for payroll batches, in which one company account pays a JSON list of payees."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    exists,
    expr,
    isnotnull,
    isnull,
    posexplode_outer,
    sort_array,
    when,
)

from tallyhouse.functions import documents
from tallyhouse.functions.conditions import first_matching_label
from tallyhouse.functions.money import zero_if_null, multiply_amount, total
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
from tallyhouse.sources.tables import MONEY_TYPE

_BATCH_COLUMNS = (
    "request_id",
    "requested_at",
    "from_account_number",
    "company",
    "payload_fault",
)


def screen_batches(requests: DataFrame, bank: Bank) -> DataFrame:
    """Return one row per batch item, with its payee, converted amounts, `code` and `message`.

    A batch that is empty or has a `payload_fault` yields a single row with a null `item_no`.
    """
    batches = ledger.deduplicate_requests(
        requests, "payroll", "requested_at", "from_account_number", "payments_json"
    )
    batches = ledger.look_up_account(
        batches, bank.parties(), "from_account_number", "company"
    )
    items = _explode_batch_items(batches).join(bank.payees(), "iin", "left")
    source_currency = col("company.currency")
    amount = col("amount")
    items = bank.rates.with_base_rate(items, source_currency, "requested_at")
    items = bank.rates.with_rate(
        items, source_currency, col("payee.currency"), "requested_at", "pair_rate"
    )
    rules = [
        ValidationRule("EMP001", isnull("payee"), "The payee has no active account"),
        ValidationRule(
            "EMP002",
            col("payee.owner_status") != "active",
            "The payee is not an active customer",
        ),
        ValidationRule(
            "EXC001",
            isnull("pair_rate") | isnull("base_rate"),
            "A rate for the payment is missing",
        ),
        ValidationRule(
            "BADAM", amount.isNull() | (amount <= 0), "The amount must be positive"
        ),
    ]
    is_paid = col("success")
    return apply_rules(items, rules, "Paid").withColumns(
        {
            "credited": when(is_paid, multiply_amount(amount, col("pair_rate"), 20)),
            "amount_kzt": when(is_paid, multiply_amount(amount, col("base_rate"), 20)),
        }
    )


def summarize(items: DataFrame) -> DataFrame:
    """Aggregate items into one row per batch with the totals it would pay if accepted.

    The size of the collected `failed_items` is bounded by the batch's payload.
    """
    is_paid = col("success")
    is_failed = isnotnull("item_no") & ~is_paid
    failure_details = expr(
        "struct(item_no, iin, amount, message AS error, code AS error_code)"
    )
    batch_totals = items.groupBy("request_id").agg(
        zero_if_null(total("amount")).alias("total_amount"),
        count_if(is_paid).alias("paid_count"),
        count_if(is_failed).alias("failed_count"),
        zero_if_null(total(when(is_paid, col("amount")))).alias("processed_amount"),
        zero_if_null(total("amount_kzt")).alias("processed_kzt"),
        documents.write(
            sort_array(collect_list(when(is_failed, failure_details)))
        ).alias("failed_items"),
    )
    return (
        items.filter("item_no IS NULL OR item_no = 1")
        .select(*_BATCH_COLUMNS)
        .join(batch_totals, "request_id")
    )


def legs(items: DataFrame, batches: DataFrame) -> DataFrame:
    """Build the balance and daily limit legs for each batch that passes validation.

    The balance must cover all items, including failed ones, but only paid items are debited. Payroll
    is not checked against the daily limit, but counts toward it for later transfers.
    """
    company_account_id = col("company.account_id")
    is_valid = passes_all_rules(_build_validation_rules())
    debits = explode_legs(
        batches.filter(is_valid),
        build_balance_leg(
            company_account_id,
            -col("processed_amount"),
            expr("company.balance - total_amount"),
        ),
        build_daily_limit_leg(company_account_id, -col("processed_kzt")),
    )
    credit = build_balance_leg(col("payee.account_id"), col("credited"))
    return debits.unionByName(explode_legs(items.filter(is_valid), credit))


def evaluate_in_order(batches: DataFrame, prior_totals: DataFrame) -> DataFrame:
    """Add `code` and `message` using the output of `funds.compute_prior_totals`. A rejected batch pays nothing."""
    balance = col("company.balance") + zero_if_null("balance_moved")
    currency_col = "company.currency"
    insufficient_funds_message = format_template(
        "A balance of %s cannot cover %s", balance, "total_amount"
    )
    rules = [
        *_build_validation_rules(),
        ValidationRule(
            "INSUB", balance < col("total_amount"), insufficient_funds_message
        ),
    ]
    success_message = format_template(
        "%s paid and %s failed; %s of %s %s paid out",
        *(
            "paid_count",
            "failed_count",
            "processed_amount",
            "total_amount",
            currency_col,
        ),
    )
    evaluated = apply_rules(
        batches.join(prior_totals, "request_id", "left"), rules, success_message
    )
    is_accepted = col("success")
    result_cols = ("paid_count", "failed_count", "processed_amount")
    return evaluated.withColumns(
        {
            **{
                name: zero_if_null(when(is_accepted, col(name))) for name in result_cols
            },
            "total_amount": when(
                passes_all_rules(_build_validation_rules()), col("total_amount")
            ),
            "failed_items": when(is_accepted, col("failed_items")).otherwise("[]"),
        }
    )


def _build_validation_rules() -> list[ValidationRule]:
    return [
        *build_account_status_rules("company"),
        ValidationRule("BADJS", isnotnull("payload_fault"), col("payload_fault")),
    ]


def _explode_batch_items(batches: DataFrame) -> DataFrame:
    parsed_items = documents.parse_literal_array(
        col("payments_json"), ["iin", "amount", "description"]
    )
    has_invalid_amount = exists(
        "items",
        lambda item: item["amount"].isNotNull()
        & documents.cast_literal(item["amount"], MONEY_TYPE).isNull(),
    )
    parse_error = first_matching_label(
        {
            "The payments are not a JSON array of objects": isnull("items"),
            "An amount is not a sum of money": has_invalid_amount,
        }
    )
    parsed_batches = documents.parse_once(batches, "items", parsed_items).withColumn(
        "payload_fault", parse_error
    )
    well_formed_items = when(isnull("payload_fault"), col("items"))
    return parsed_batches.select(
        *_BATCH_COLUMNS, posexplode_outer(well_formed_items).alias("position", "item")
    ).select(
        *_BATCH_COLUMNS,
        (col("position") + 1).alias("item_no"),
        documents.cast_literal(col("item.iin"), "string").alias("iin"),
        documents.cast_literal(col("item.amount"), MONEY_TYPE).alias("amount"),
        documents.cast_literal(col("item.description"), "string").alias("description"),
    )
