"""Account statements with debits, credits and running balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null, multiply_amount
from tallyhouse.operators.joins import per_key
from tallyhouse.operators.ordered import earlier, running_sum
from tallyhouse.plans.currency.rates import RateHistory
from tallyhouse.plans.ledger import completed_transactions
from tallyhouse.sources.scratch import materialize, scoped
from tallyhouse.sources.warehouse import Warehouse

STATEMENTS_TABLE = "account_statements"


@scoped
def account_statements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each account's completed debits and credits in the account currency, with a running balance.

    Lines are in posting order, and the closing balance equals the stored account balance. An amount with
    no applicable exchange rate has a null movement and does not affect the balance.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    rates = RateHistory(warehouse.read("exchange_rates"))
    movements = materialize(
        _build_account_movements(
            warehouse.read("bank_transactions"), warehouse.read("bank_accounts"), rates
        )
    )
    opening_balances = per_key(
        movements,
        ["account_id"],
        (F.max("balance") - zero_if_null(F.sum("movement"))).alias("opening"),
    )
    order_by = ["transaction_id", col("leg") == "credit"]
    running_totals = earlier(
        movements,
        ["account_id"],
        order_by,
        lines=running_sum(lit(1)),
        moved=running_sum("movement"),
    )
    statements = running_totals.join(opening_balances, "account_id").select(
        "transaction_id",
        "leg",
        "account_id",
        (col("lines") + 1).alias("line_no"),
        "created_at",
        "movement",
        (col("opening") + col("moved") + zero_if_null("movement"))
        .cast(TOTAL_TYPE)
        .alias("balance_after"),
    )
    warehouse.publish({STATEMENTS_TABLE: statements})
    return warehouse.read(STATEMENTS_TABLE)


def _build_account_movements(
    ledger: DataFrame, accounts: DataFrame, rates: RateHistory
) -> DataFrame:
    legs = completed_transactions(ledger).selectExpr(
        "transaction_id",
        "created_at",
        "currency",
        "stack(2, 'debit', from_account_id, -amount, 'credit', to_account_id, amount) AS (leg, account_id, amount)",
    )
    account_legs = legs.join(
        accounts.selectExpr("account_id", "currency AS own_currency", "balance"),
        "account_id",
    )
    legs_with_rates = rates.with_conversion(
        account_legs, col("currency"), col("own_currency"), "created_at"
    )
    movement = multiply_amount(col("amount"), col("pair_rate"), 24).alias("movement")
    return legs_with_rates.select(
        "transaction_id", "leg", "account_id", "created_at", "balance", movement
    )
