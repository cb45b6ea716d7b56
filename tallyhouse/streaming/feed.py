"""Streaming ingestion of the insert feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.loads.feed import (
    LINE_COLUMNS,
    TARGET_TABLES,
    parse_lines,
    select_quarantined_lines,
    select_valid_lines,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.replay import DEFAULT_NUM_BATCHES, replay
from tallyhouse.streaming.sinks import publish_sink

QUARANTINE_TABLE = "staged_quarantine"


def feed_ingest(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate feed lines and append each to its typed `staged_<target>` table or the quarantine table."""

    def route_batch(batch_df: DataFrame) -> None:
        staged_tables = {
            f"staged_{spec.name}": select_valid_lines(batch_df, spec)
            for spec in TARGET_TABLES
        }
        warehouse.publish(
            append={
                **staged_tables,
                QUARANTINE_TABLE: select_quarantined_lines(batch_df),
            }
        )

    parsed_df = parse_lines(
        feed.select(*LINE_COLUMNS).dropDuplicates(["line_id"]), TARGET_TABLES
    )
    return publish_sink(parsed_df, warehouse, "feed_ingest", route_batch)


def stream_feed_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the feed into staging and quarantine tables, and return the outcome of each line."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    replay(warehouse, "insert_feed", feed_ingest, batches)
    outcomes_df = warehouse.read(QUARANTINE_TABLE).selectExpr(
        "line_id", "target", "fault AS outcome"
    )
    for spec in TARGET_TABLES:
        staged_df = warehouse.read(f"staged_{spec.name}")
        outcomes_df = outcomes_df.union(
            staged_df.select("line_id", lit(spec.name), lit("staged"))
        )
    return outcomes_df
