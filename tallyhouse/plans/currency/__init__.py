"""Point-in-time exchange rate lookups and currency conversion."""

from tallyhouse.plans.currency.jobs import (
    convert_currency,
    ledger_rate_audit,
    rate_lookup,
)

__all__ = ["convert_currency", "ledger_rate_audit", "rate_lookup"]
