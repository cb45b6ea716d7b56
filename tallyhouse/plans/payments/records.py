"""Build ledger rows and audit records from journal entries with assigned IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tallyhouse.functions.documents import to_json_object


def build_ledger_rows(journal: DataFrame) -> DataFrame:
    """Build a completed ledger row for each payment."""
    return journal.filter(isnotnull("transaction_id")).selectExpr(
        "transaction_id",
        "from_account_id",
        "to_account_id",
        "amount",
        "currency",
        "exchange_rate",
        "amount_kzt",
        "'transfer' AS type",
        "'completed' AS status",
        "requested_at AS created_at",
        "requested_at AS completed_at",
        "description",
    )


def audit_records(journal: DataFrame) -> DataFrame:
    """Build an audit record for each event.

    `record_id` is the transaction ID for a successful transfer, the payee's account ID for a
    successful salary payment, and 0 otherwise.
    """
    events = journal.filter(isnotnull("log_id")).withColumn(
        "new_values", _build_event_json()
    )
    return events.selectExpr(
        "log_id",
        "if(kind = 'transfer', 'transactions', 'batch_processing') AS table_name",
        "CASE event WHEN 'transfer' THEN transaction_id WHEN 'salary_payment' THEN to_account_id ELSE 0 END"
        " AS record_id",
        "'INSERT' AS action",
        "string(NULL) AS old_values",
        "new_values",
        "if(kind = 'transfer', 'system', 'batch_processor') AS changed_by",
        "requested_at AS changed_at",
        "string(NULL) AS ip_address",
    )


def _build_event_json() -> Column:
    """Build each event's JSON payload from its source columns. Audit log consumers depend on these keys."""
    transfer_fields = dict(
        from_account="from_account_number",
        to_account="to_account_number",
        amount="amount",
        currency="currency",
    )
    batch_fields = dict(type="event", company_account="from_account_number")
    salary_fields = dict(batch_fields, employee_iin="iin", amount="amount")
    error_fields = dict(error="message", error_code="code")
    fields_by_event = {
        "transfer": dict(
            transfer_fields,
            converted_amount="credited",
            to_currency="to_currency",
            status=lit("completed"),
        ),
        "transfer_failed": dict(transfer_fields, **error_fields),
        "salary_payment": dict(
            salary_fields,
            currency="currency",
            converted_amount="credited",
            employee_currency="to_currency",
            status=lit("success"),
        ),
        "salary_payment_failed": dict(
            salary_fields, **error_fields, status=lit("failed")
        ),
        "batch_summary": dict(
            batch_fields,
            total_payments=col("paid_count") + col("failed_count"),
            successful="paid_count",
            failed="failed_count",
            total_amount="total_amount",
            processed_amount="processed_amount",
            company_currency="currency",
            processing_time="requested_at",
        ),
    }
    return coalesce(
        *(
            when(col("event") == event, to_json_object(**fields))
            for event, fields in fields_by_event.items()
        )
    )
