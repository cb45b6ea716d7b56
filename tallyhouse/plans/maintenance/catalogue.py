"""Maintenance jobs for menu items and orders."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, lit, when

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.joins import flag_matches
from tallyhouse.operators.mutations import delete, update
from tallyhouse.sources.warehouse import Warehouse


def order_maintenance_script(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keep_from: date = date(1996, 1, 1)
) -> DataFrame:
    """Discount pending orders, delete finished orders dated before `keep_from`, then delete orphaned line items.

    Publishes `orders` and `lineitem`, and returns the remaining orders with their line counts.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    status = col("o_orderstatus")
    discount_assignments = {
        "o_totalprice": col("o_totalprice") * 0.9,
        "o_orderstatus": lit("Discounted"),
    }
    orders_df = update(
        warehouse.read("orders"), discount_assignments, status == "P"
    ).table
    orders_df = delete(
        orders_df, (status == "F") & (col("o_orderdate") < timestamp_literal(keep_from))
    ).table
    join_condition = col("l_orderkey") == col("o_orderkey")
    warehouse.publish(
        {
            "orders": orders_df,
            "lineitem": warehouse.read("lineitem").join(
                orders_df, join_condition, "left_semi"
            ),
        }
    )
    line_counts_df = warehouse.read("lineitem").groupBy("l_orderkey").count()
    return (
        warehouse.read("orders")
        .join(line_counts_df, join_condition, "left")
        .select(
            "o_orderkey",
            status.alias("payment_status"),
            col("o_totalprice").alias("total_amount"),
            zero_if_null("count").alias("line_count"),
        )
    )


def maintain_menu(
    warehouse: Warehouse,
    menu_df: DataFrame,
    order_lines_df: DataFrame,
    repriced_category: str,
    bulk_quantity: int,
) -> DataFrame:
    """Run the menu maintenance script, then publish and return `menu_items`.

    Reprices one category, recategorises all items by price tier, marks bulk-ordered items as
    unavailable and deletes unavailable items priced below 5. `menu_df` must have `item_id`, `category`,
    `base_price` and `is_available`; `order_lines_df` must have `item_id` and `quantity`.
    """
    price = col("base_price")
    price_tier = (
        when(price > 20, "Premium")
        .when(price.between(10, 20), "Standard")
        .otherwise("Budget")
    )
    # Exclude NaN explicitly, since Spark treats it as greater than any number.
    bulk_items_df = order_lines_df.filter(
        (col("quantity") > bulk_quantity) & ~isnan("quantity")
    ).select("item_id")
    menu_df = update(
        menu_df,
        {"base_price": price * Decimal("1.08")},
        col("category") == repriced_category,
    ).table
    menu_df = update(menu_df, {"category": price_tier}).table
    menu_df = flag_matches(menu_df, ["item_id"], bulk_items_df, "sold_out")
    menu_df = update(menu_df, {"is_available": lit(False)}, col("sold_out")).table.drop(
        "sold_out"
    )
    warehouse.publish(
        {"menu_items": delete(menu_df, ~col("is_available") & (price < 5)).table}
    )
    return warehouse.read("menu_items")
