"""Input table definitions. Tables are read with their declared schemas, without schema inference."""

from tallyhouse.sources.specs import Field, ForeignKey, TableSpec

MONEY_TYPE = "decimal(15,2)"
RATE_TYPE = "decimal(10,6)"
TIMESTAMP_TYPE = "timestamp_ntz"

BANK_CUSTOMERS = TableSpec(
    "bank_customers",
    (
        Field("customer_id", "bigint"),
        Field("tin", required=True),
        Field("full_name", required=True),
        Field("phone"),
        Field("email"),
        Field("status"),
        Field("created_at", TIMESTAMP_TYPE),
        Field("daily_limit_kzt", MONEY_TYPE, default="1000000"),
    ),
    key=("customer_id",),
    checks={
        "tin_length": "length(tin) = 12",
        "status_known": "status IN ('active', 'blocked', 'frozen')",
    },
)

BANK_ACCOUNTS = TableSpec(
    "bank_accounts",
    (
        Field("account_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("account_number", required=True),
        Field("currency"),
        Field("balance", MONEY_TYPE, default="0"),
        Field("is_active", "boolean", default="true"),
        Field("opened_at", TIMESTAMP_TYPE),
        Field("closed_at", TIMESTAMP_TYPE),
    ),
    key=("account_id",),
    checks={"currency_known": "currency IN ('KZT', 'USD', 'EUR', 'RUB')"},
    foreign_keys=(ForeignKey(("customer_id",), "bank_customers"),),
)

EXCHANGE_RATES = TableSpec(
    "exchange_rates",
    (
        Field("rate_id", "bigint"),
        Field("from_currency", required=True),
        Field("to_currency", required=True),
        Field("rate", RATE_TYPE, required=True),
        Field("valid_from", TIMESTAMP_TYPE, required=True),
        Field("valid_to", TIMESTAMP_TYPE),
    ),
    key=("rate_id",),
)

BANK_TRANSACTIONS = TableSpec(
    "bank_transactions",
    (
        Field("transaction_id", "bigint"),
        Field("from_account_id", "bigint"),
        Field("to_account_id", "bigint"),
        Field("amount", MONEY_TYPE, required=True),
        Field("currency", required=True),
        Field("exchange_rate", RATE_TYPE, default="1"),
        Field("amount_kzt", MONEY_TYPE, required=True),
        Field("type"),
        Field("status"),
        Field("created_at", TIMESTAMP_TYPE),
        Field("completed_at", TIMESTAMP_TYPE),
        Field("description"),
    ),
    key=("transaction_id",),
    checks={
        "type_known": "type IN ('transfer', 'deposit', 'withdrawal')",
        "status_known": "status IN ('pending', 'completed', 'failed', 'reversed')",
    },
    foreign_keys=(
        ForeignKey(("from_account_id",), "bank_accounts"),
        ForeignKey(("to_account_id",), "bank_accounts"),
    ),
)

PAYMENT_REQUESTS = TableSpec(
    "payment_requests",
    (
        Field("request_id", "bigint", required=True),
        Field("requested_at", TIMESTAMP_TYPE, required=True),
        Field("kind", required=True),
        Field("from_account_number"),
        Field("to_account_number"),
        Field("amount", MONEY_TYPE),
        Field("currency"),
        Field("description"),
        Field("payments_json"),
    ),
)

AUDIT_LOG = TableSpec(
    "audit_log",
    (
        Field("log_id", "bigint"),
        Field("table_name", required=True),
        Field("record_id", "bigint", required=True),
        Field("action"),
        Field("old_values"),
        Field("new_values"),
        Field("changed_by"),
        Field("changed_at", TIMESTAMP_TYPE),
        Field("ip_address"),
    ),
    key=("log_id",),
)

ACCOUNT_CHANGES = TableSpec(
    "account_changes",
    (
        Field("seq", "bigint", required=True),
        Field("txn_id", "bigint", required=True),
        Field("op", required=True),
        Field("savepoint_name"),
        Field("account_id", "bigint"),
        Field(
            "new_row",
            f"struct<account_number string, currency string, balance {MONEY_TYPE}, is_active boolean>",
        ),
        Field("changed_by"),
        Field("changed_at", TIMESTAMP_TYPE, required=True),
    ),
)

INSERT_FEED = TableSpec(
    "insert_feed",
    (
        Field("line_id", "bigint", required=True),
        Field("statement_id", "bigint", required=True),
        Field("target", required=True),
        Field("row_json"),
        Field("received_at", TIMESTAMP_TYPE, required=True),
    ),
)

DEPARTMENTS = TableSpec(
    "departments",
    (
        Field("dept_id", "bigint"),
        Field("dept_name"),
        Field("location"),
        Field("budget", "int"),
        Field("manager_id", "bigint"),
    ),
    key=("dept_id",),
)

EMPLOYEES = TableSpec(
    "employees",
    (
        Field("emp_id", "bigint"),
        Field("first_name"),
        Field("last_name"),
        Field("department"),
        Field("dept_id", "bigint"),
        Field("salary", "decimal(10,2)"),
        Field("hire_date", "date"),
        Field("status", default="'Active'"),
        Field("manager_id", "bigint"),
        Field("email"),
        Field("phone"),
    ),
    key=("emp_id",),
    checks={
        "name_required": "first_name IS NOT NULL AND last_name IS NOT NULL",
        "hire_date_required": "hire_date IS NOT NULL",
        "salary_positive": "salary > 0",
    },
    foreign_keys=(
        ForeignKey(("dept_id",), "departments", "cascade"),
        ForeignKey(("manager_id",), "employees", "keep"),
    ),
)

PROJECTS = TableSpec(
    "projects",
    (
        Field("project_id", "bigint"),
        Field("project_name"),
        Field("dept_id", "bigint"),
        Field("budget", "decimal(12,2)"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("status"),
    ),
    key=("project_id",),
    checks={
        "name_required": "project_name IS NOT NULL",
        "ends_after_start": "end_date > start_date",
        "status_known": "status IN ('Active', 'Completed', 'On hold')",
    },
    foreign_keys=(ForeignKey(("dept_id",), "departments", "cascade"),),
)

ASSIGNMENTS = TableSpec(
    "assignments",
    (
        Field("assignment_id", "bigint"),
        Field("employee_id", "bigint"),
        Field("project_id", "bigint"),
        Field("hours_worked", "decimal(5,1)"),
        Field("assignment_date", "date"),
    ),
    key=("assignment_id",),
    checks={"hours_in_range": "hours_worked BETWEEN 0 AND 500"},
    foreign_keys=(
        ForeignKey(("employee_id",), "employees", "cascade"),
        ForeignKey(("project_id",), "projects", "cascade"),
    ),
)

ORDERS = TableSpec(
    "orders",
    (
        Field("o_orderkey", "bigint"),
        Field("o_custkey", "bigint"),
        Field("o_orderstatus"),
        Field("o_totalprice", "double"),
        Field("o_orderdate", TIMESTAMP_TYPE),
        Field("o_orderpriority"),
    ),
    key=("o_orderkey",),
)

LINEITEM = TableSpec(
    "lineitem",
    (
        Field("l_orderkey", "bigint", required=True),
        Field("l_partkey", "bigint"),
        Field("l_suppkey", "bigint"),
        Field("l_linenumber", "int"),
        Field("l_quantity", "double"),
        Field("l_extendedprice", "double"),
        Field("l_discount", "double"),
        Field("l_tax", "double"),
        Field("l_returnflag"),
        Field("l_linestatus"),
        Field("l_shipdate", TIMESTAMP_TYPE),
    ),
)

HOSPITAL_WARDS = TableSpec(
    "hospital_wards",
    (
        Field("ward_ref", "bigint"),
        Field("dept_code"),
        Field("dept_name"),
        Field("location"),
        Field("rooms", "array<int>"),
    ),
    key=("ward_ref",),
)

HOSPITAL_PATIENTS = TableSpec(
    "hospital_patients",
    (
        Field("patient_ref", "bigint"),
        Field("name"),
        Field("birthdate", "date"),
        Field(
            "address",
            "struct<street: string, city: string, state: string, zip: string>",
        ),
        Field("insurance_info"),
        Field("phones", "array<string>"),
    ),
    key=("patient_ref",),
)

HOSPITAL_DOCTORS = TableSpec(
    "hospital_doctors",
    (
        Field("doctor_ref", "bigint"),
        Field("name"),
        Field("specializations", "array<string>"),
        Field("phones", "array<string>"),
    ),
    key=("doctor_ref",),
)

HOSPITAL_ENTRIES = TableSpec(
    "hospital_entries",
    (
        Field("entry_ref", "bigint"),
        Field("kind", required=True),
        Field("patient_ref", "bigint"),
        Field("doctor_ref", "bigint"),
        Field("date_time", TIMESTAMP_TYPE),
        Field("purpose"),
        Field("notes"),
        Field("dosage"),
        Field("instruction"),
    ),
    key=("entry_ref",),
)

BANK_TABLES = (BANK_CUSTOMERS, BANK_ACCOUNTS, EXCHANGE_RATES, BANK_TRANSACTIONS)
STAFF_TABLES = (DEPARTMENTS, EMPLOYEES, PROJECTS, ASSIGNMENTS)
LOG_TABLES = (PAYMENT_REQUESTS, AUDIT_LOG, ACCOUNT_CHANGES, INSERT_FEED)
HOSPITAL_SOURCE_TABLES = (
    HOSPITAL_WARDS,
    HOSPITAL_PATIENTS,
    HOSPITAL_DOCTORS,
    HOSPITAL_ENTRIES,
)
TABLE_SPECS = {
    spec.name: spec
    for spec in (
        *BANK_TABLES,
        *STAFF_TABLES,
        *LOG_TABLES,
        *HOSPITAL_SOURCE_TABLES,
        ORDERS,
        LINEITEM,
    )
}

# Timestamp column used to partition each table by date during compaction.
DAY_PARTITION_COLUMNS = {
    "bank_transactions": "created_at",
    "audit_log": "changed_at",
    "insert_feed": "received_at",
}


def table_path(input_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{input_dir}/{name}.parquet"
