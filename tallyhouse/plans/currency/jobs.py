"""Jobs that apply historical exchange rates to payment requests and the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from tallyhouse.functions.conditions import first_matching_label
from tallyhouse.functions.money import multiply_amount
from tallyhouse.plans.currency.rates import RateHistory
from tallyhouse.plans.ledger import deduplicate_requests
from tallyhouse.policy import BASE_CURRENCY
from tallyhouse.sources.snapshot import read_tables
from tallyhouse.sources.tables import RATE_TYPE


def rate_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the rate to the base currency as of each transfer request, defaulting to 1 if there is no quote.

    Also registers the lookup as the SQL function `exchange_rate(from_currency, to_currency, time)`.
    """
    requests_df, quotes_df = read_tables(
        spark, input_dir, "payment_requests", "exchange_rates"
    )
    rate_history = RateHistory(quotes_df)
    rate_history.register()
    transfers_df = deduplicate_requests(
        requests_df, "transfer", "currency", "requested_at"
    )
    with_quote_df = rate_history.with_quote(
        transfers_df, col("currency"), lit(BASE_CURRENCY), "requested_at", "quote"
    )
    rate = coalesce("quote.rate", lit(1).cast(RATE_TYPE))
    return with_quote_df.select("request_id", "quote.rate_id", rate.alias("rate"))


def convert_currency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each ledger amount to the receiving account's currency, using the rate as of `created_at`."""
    ledger_df, accounts_df, quotes_df = read_tables(
        spark, input_dir, "bank_transactions", "bank_accounts", "exchange_rates"
    )
    receivers_df = accounts_df.select("account_id", "currency").toDF(
        "to_account_id", "to_currency"
    )
    with_rates_df = RateHistory(quotes_df).with_conversion(
        ledger_df.join(receivers_df, "to_account_id"),
        col("currency"),
        col("to_currency"),
        "created_at",
    )
    return with_rates_df.select(
        "transaction_id",
        "to_currency",
        "route",
        col("pair_rate").alias("rate"),
        multiply_amount(col("amount"), col("pair_rate"), 24).alias("converted"),
    )


def ledger_rate_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find foreign-currency rows that have no rate or whose `amount_kzt` does not match the historical rate."""
    ledger_df, quotes_df = read_tables(
        spark, input_dir, "bank_transactions", "exchange_rates"
    )
    foreign_currency_df = ledger_df.filter(col("currency") != BASE_CURRENCY)
    with_rates_df = RateHistory(quotes_df).with_base_rate(
        foreign_currency_df, col("currency"), "created_at"
    )
    expected_kzt = multiply_amount(col("amount"), col("base_rate"), 20)
    difference_kzt = (col("amount_kzt") - expected_kzt).cast("decimal(20,2)")
    return with_rates_df.select(
        "transaction_id",
        first_matching_label(
            {"no_rate": isnull("base_rate"), "mismatch": difference_kzt != 0}
        ).alias("finding"),
        col("base_rate").alias("valid_rate"),
        expected_kzt.alias("expected_kzt"),
        difference_kzt.alias("difference_kzt"),
    ).dropna(subset="finding")
