"""Carry failed payroll items forward to the next batch for retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    json_array_length,
    lit,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions import documents
from tallyhouse.functions.binding import let
from tallyhouse.functions.money import zero_if_null, total
from tallyhouse.operators.ordered import with_previous_row
from tallyhouse.plans.ledger import deduplicate_requests
from tallyhouse.plans.payments import payroll
from tallyhouse.plans.payments.bank import Bank
from tallyhouse.sources.scratch import materialize, scoped
from tallyhouse.sources.warehouse import Warehouse

EXTENDED_PAYROLLS_TABLE = "extended_payrolls"


@scoped
def carry_failed_salaries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each batch's failed items with a positive amount to the JSON array of the company's next batch.

    Only a batch's original items are carried forward, so each is carried at most once and reruns add
    no duplicates. Nothing is posted. Publishes every parseable batch from a known company as
    `extended_payrolls`.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    requests = warehouse.read("payment_requests")
    warehouse.publish(
        {
            EXTENDED_PAYROLLS_TABLE: _find_extended_payrolls(
                requests, payroll.screen_batches(requests, Bank.read(warehouse))
            )
        }
    )
    last_item = try_element_at(
        documents.parse_literal_array(col("payments_json"), ["iin"]), lit(-1)
    )
    return documents.parse_once(
        warehouse.read(EXTENDED_PAYROLLS_TABLE), "last_item", last_item
    ).select(
        "request_id",
        "previous_request_id",
        "own_count",
        json_array_length("payments_json").cast("bigint").alias("total_count"),
        "carried_amount",
        documents.cast_literal(col("last_item.iin"), "string").alias("last_iin"),
        "payments_json",
    )


def _find_extended_payrolls(requests: DataFrame, items: DataFrame) -> DataFrame:
    is_retryable = expr("NOT success AND amount > 0")
    well_formed_items = items.filter("company IS NOT NULL AND payload_fault IS NULL")
    failures = well_formed_items.groupBy("request_id").agg(
        sort_array(collect_list(when(is_retryable, col("item_no")))).alias("failed"),
        total(when(is_retryable, col("amount"))).alias("failed_amount"),
    )
    payloads = deduplicate_requests(
        requests, "payroll", "requested_at", "from_account_number", "payments_json"
    )
    batches = materialize(payloads.join(failures, "request_id"))
    raw_items = documents.split_json_array(col("payments_json"))
    carried_forward = batches.filter(size("failed") > 0).select(
        col("request_id").alias("previous_request_id"),
        let(
            raw_items,
            lambda elements: transform("failed", lambda item_no: elements[item_no - 1]),
        ).alias("carried"),
        col("failed_amount").alias("carried_amount"),
    )
    return (
        with_previous_row(
            batches, ["from_account_number"], ["request_id"], [], "before"
        )
        .withColumn("previous_request_id", col("before.request_id"))
        .join(carried_forward, "previous_request_id", "left")
        .select(
            "request_id",
            "requested_at",
            "from_account_number",
            "previous_request_id",
            json_array_length("payments_json").cast("bigint").alias("own_count"),
            zero_if_null("carried_amount").alias("carried_amount"),
            documents.append_items(col("payments_json"), col("carried")).alias(
                "payments_json"
            ),
        )
    )
