"""Table copies optimized for specific access patterns, and the queries that use them."""

from tallyhouse.plans.layouts.compaction import compact_table
from tallyhouse.plans.layouts.keys import (
    build_stored_keys,
    lookup_key,
    lookup_stored_keys,
)
from tallyhouse.plans.layouts.ledger_copies import (
    account_activity_bucketed,
    recent_transfers_clustered,
)
from tallyhouse.plans.layouts.lookups import (
    active_account_lookup,
    email_lookup_table,
    payee_tin_lookup,
)

__all__ = [
    "account_activity_bucketed",
    "active_account_lookup",
    "build_stored_keys",
    "compact_table",
    "email_lookup_table",
    "lookup_key",
    "lookup_stored_keys",
    "payee_tin_lookup",
    "recent_transfers_clustered",
]
