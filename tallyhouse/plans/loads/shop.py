"""Full and incremental loads of the four shop tables from the insert feed."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from tallyhouse.functions.dates import in_date_range
from tallyhouse.operators.constraints import (
    find_key_violations,
    require_no_violations,
    with_violations,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.loads.feed import (
    SHOP_TABLES,
    deduplicate_lines,
    filter_lines_by_target,
    parse_lines,
    select_quarantined_lines,
    select_valid_lines,
)
from tallyhouse.policy import REPORT_DATE
from tallyhouse.sources.scratch import materialize, scoped
from tallyhouse.sources.warehouse import Warehouse

_DAILY_OUTCOME_SCHEMA = (
    "line_id bigint, target string, load_date date, outcome string, row_key bigint"
)


@scoped
def load_shop_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run a full load of the shop tables, validating each line's types, checks, keys and foreign keys.

    Publishes `shop_<table>`, `shop_quarantine` and `shop_outcomes`, and returns `shop_outcomes`. With
    `strict`, any rejected line fails the job and nothing is published.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    lines_df = _validate_lines(warehouse.read("insert_feed"), stored={})
    if strict:
        require_no_violations(
            {
                spec.name: filter_lines_by_target(lines_df, [spec])
                for spec in SHOP_TABLES
            }
        )
    warehouse.publish(
        {**_split_into_tables(lines_df), "shop_outcomes": _build_outcomes(lines_df)}
    )
    return warehouse.read("shop_outcomes")


@scoped
def load_shop_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    day: date = REPORT_DATE,
) -> DataFrame:
    """Append the lines received on `day` to the shop tables, also validating keys against existing rows.

    On a key conflict, the existing row is kept. Each day's load is atomic and idempotent: a rerun
    returns the original outcomes.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    step = f"shop load of {day}"
    if not warehouse.done(step):
        existing_tables = {
            spec.name: warehouse.read(name)
            for spec in SHOP_TABLES
            if warehouse.has(name := f"shop_{spec.name}")
        }
        feed_df = warehouse.read("insert_feed", days=(day, day))
        lines_df = _validate_lines(
            feed_df.filter(in_date_range(col("received_at"), day, day)), existing_tables
        )
        outcomes_df = _build_outcomes(lines_df).select(
            "line_id", "target", lit(day).alias("load_date"), "outcome", "row_key"
        )
        warehouse.publish(
            append=_split_into_tables(lines_df), step=step, returning=outcomes_df
        )
    return warehouse.returned(step)


def load_shop_increments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each unprocessed day of the feed in date order, and return the outcomes for all days."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    days = (
        filter_lines_by_target(warehouse.read("insert_feed"), SHOP_TABLES)
        .select(to_date("received_at"))
        .distinct()
        .collect()
    )
    daily_outcomes = [
        load_shop_day(spark, input_dir, warehouse.output_dir, day=day)
        for (day,) in sorted(days)
    ]
    return (
        union_all(daily_outcomes)
        if daily_outcomes
        else spark.createDataFrame([], _DAILY_OUTCOME_SCHEMA)
    )


@scoped
def load_statements_strict(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load multi-row inserts atomically: a row-level error in any line rejects its whole statement.

    Publishes `strict_<table>`, `strict_quarantine` and `strict_statements`, and returns `strict_statements`.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    lines_df = materialize(
        parse_lines(
            deduplicate_lines(warehouse.read("insert_feed"), SHOP_TABLES), SHOP_TABLES
        )
    )
    statements_df = materialize(
        lines_df.groupBy("statement_id").agg(
            count("*").alias("line_count"),
            count("fault").alias("faulty_count"),
            F.min(when(isnotnull("fault"), col("line_id"))).alias(
                "first_faulty_line_id"
            ),
            (count("fault") == 0).alias("loaded"),
        )
    )
    failed_statements_df = statements_df.filter(~col("loaded"))
    accepted_df = lines_df.join(failed_statements_df, "statement_id", "left_anti")
    rejected_df = lines_df.join(
        failed_statements_df, "statement_id", "left_semi"
    ).fillna({"fault": "statement_failed"})
    tables = {
        f"strict_{spec.name}": select_valid_lines(accepted_df, spec).drop("line_id")
        for spec in SHOP_TABLES
    }
    warehouse.publish(
        {
            **tables,
            "strict_quarantine": select_quarantined_lines(rejected_df),
            "strict_statements": statements_df,
        }
    )
    return warehouse.read("strict_statements")


def _validate_lines(feed_df: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Return the typed shop lines with their first violation in `fault`, reading and parsing the feed only once."""
    lines_df = materialize(
        parse_lines(deduplicate_lines(feed_df, SHOP_TABLES), SHOP_TABLES)
    )
    violations = find_key_violations(
        SHOP_TABLES,
        {spec.name: filter_lines_by_target(lines_df, [spec]) for spec in SHOP_TABLES},
        "line_id",
        stored,
    )
    return materialize(with_violations(lines_df, union_all(violations.values())))


def _split_into_tables(lines_df: DataFrame) -> dict[str, DataFrame]:
    tables = {
        f"shop_{spec.name}": select_valid_lines(lines_df, spec).drop("line_id")
        for spec in SHOP_TABLES
    }
    return {**tables, "shop_quarantine": select_quarantined_lines(lines_df)}


def _build_outcomes(lines_df: DataFrame) -> DataFrame:
    row_key = coalesce(
        *(when(col("target") == spec.name, col(spec.key[0])) for spec in SHOP_TABLES)
    )
    outcome = coalesce("fault", lit("accepted")).alias("outcome")
    return lines_df.select(
        "line_id", "target", outcome, when(isnull("fault"), row_key).alias("row_key")
    )
