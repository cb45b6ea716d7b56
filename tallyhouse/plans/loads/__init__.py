"""Load raw rows into typed tables, enforcing declared constraints and quarantining invalid rows."""

from tallyhouse.plans.loads.bank import load_bank_files
from tallyhouse.plans.loads.hires import (
    coerce_hire_rows,
    hire_employees,
    hire_if_absent,
)
from tallyhouse.plans.loads.hospital import load_hospital_records
from tallyhouse.plans.loads.shop import (
    load_shop_day,
    load_shop_increments,
    load_shop_tables,
    load_statements_strict,
)

__all__ = [
    "coerce_hire_rows",
    "hire_employees",
    "hire_if_absent",
    "load_bank_files",
    "load_hospital_records",
    "load_shop_day",
    "load_shop_increments",
    "load_shop_tables",
    "load_statements_strict",
]
