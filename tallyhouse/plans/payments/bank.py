"""The bank state used to validate payment requests."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, struct

from tallyhouse.operators.joins import per_key
from tallyhouse.plans.currency.rates import RateHistory
from tallyhouse.plans.ledger import by_number, filter_limited_transfers
from tallyhouse.session import BROADCAST_ROWS, get_setting
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Bank:
    """Accounts, customers, exchange rates and the past `transfers` that count towards daily limits."""

    accounts: DataFrame
    customers: DataFrame
    rates: RateHistory
    transfers: DataFrame
    stored_parties: DataFrame | None = None

    @classmethod
    def read(cls, warehouse: Warehouse) -> "Bank":
        """Read the current bank state from the warehouse."""
        return cls(
            accounts=warehouse.read("bank_accounts"),
            customers=warehouse.read("bank_customers"),
            rates=RateHistory(warehouse.read("exchange_rates")),
            transfers=filter_limited_transfers(warehouse.read("bank_transactions")),
        )

    def named_in(self, requests: DataFrame) -> "Bank":
        """Filter the bank state to the senders and receivers in `requests`, which should be materialized.

        For a small batch, this lets Spark scan the large bank tables without shuffling them. If the batch
        is too large to broadcast, the state is returned unfiltered, since filtering would only add shuffles.
        """
        if requests.count() > get_setting(requests.sparkSession, BROADCAST_ROWS):
            return self
        account_numbers_df = requests.select(
            explode(array("from_account_number", "to_account_number"))
        ).distinct()
        accounts_df = materialize(
            self.accounts.join(
                account_numbers_df.toDF("account_number"), "account_number", "left_semi"
            )
        )
        customers_df = self.customers.join(
            accounts_df.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        return Bank(
            accounts_df,
            customers_df,
            self.rates,
            self.transfers.join(accounts_df, "account_id", "left_semi"),
        )

    def with_stored_parties(self) -> "Bank":
        """Return a copy with `parties` materialized, for reuse when validating several queues on the same accounts."""
        return replace(self, stored_parties=materialize(self.parties()))

    def parties(self) -> DataFrame:
        """Return a lookup, keyed by account number, of the sender and receiver attributes needed for validation."""
        if self.stored_parties is not None:
            return self.stored_parties
        return by_number(
            self._with_owners(),
            "currency",
            "balance",
            "is_active",
            "has_owner",
            "owner_status",
            "daily_limit_kzt",
        )

    def payees(self) -> DataFrame:
        """Return the active account with the lowest id for each taxpayer number (`iin`), as a `payee` struct."""
        active_accounts_df = (
            self._with_owners()
            .filter("is_active AND has_owner")
            .withColumnRenamed("tin", "iin")
        )
        return per_key(
            active_accounts_df,
            ["iin"],
            F.min(struct("account_id", "currency", "owner_status")).alias("payee"),
        )

    def _with_owners(self) -> DataFrame:
        owners_df = self.customers.selectExpr(
            "customer_id",
            "tin",
            "true AS has_owner",
            "status AS owner_status",
            "daily_limit_kzt",
        )
        return self.accounts.join(owners_df, "customer_id", "left")
