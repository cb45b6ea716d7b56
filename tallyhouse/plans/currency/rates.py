"""Historical exchange rate lookups. A missing quote is never derived from the inverse currency pair."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.conditions import first_matching_label
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.intervals import Timeline, valid_at
from tallyhouse.policy import BASE_CURRENCY
from tallyhouse.sources.tables import RATE_TYPE

CURRENCY_PAIR_KEYS = ("from_currency", "to_currency")
CROSS_RATE_TYPE = "decimal(14,6)"


def base_rates_at(quotes_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the quoted `rate` from each `currency` to the base currency at `as_of`."""
    base_quotes_df = quotes_df.filter(col("to_currency") == BASE_CURRENCY)
    effective_quotes_df = valid_at(
        base_quotes_df, ["from_currency"], ["rate_id", "rate"], timestamp_literal(as_of)
    )
    return effective_quotes_df.select(col("from_currency").alias("currency"), "rate")


class RateHistory:
    """Looks up exchange rates as of each row's timestamp, read from the column named by `time_col`."""

    def __init__(self, quotes_df: DataFrame):
        self._timeline = Timeline(quotes_df, CURRENCY_PAIR_KEYS, ["rate_id", "rate"])

    def with_quote(
        self,
        df: DataFrame,
        from_currency: Column,
        to_currency: Column,
        time_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add the currency pair's quote as a struct of `rate_id` and `rate`, or null if there is none."""
        return self._timeline.attach(
            df, [from_currency, to_currency], time_col, output_col
        )

    def with_rate(
        self,
        df: DataFrame,
        from_currency: Column,
        to_currency: Column,
        time_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add the direct rate: 1 if the currencies are equal, otherwise the quoted rate, or null if there is none."""
        rate = when(from_currency == to_currency, lit(1).cast(RATE_TYPE)).otherwise(
            col(output_col)["rate"]
        )
        return self.with_quote(
            df, from_currency, to_currency, time_col, output_col
        ).withColumn(output_col, rate)

    def with_base_rate(
        self, df: DataFrame, from_currency: Column, time_col: str
    ) -> DataFrame:
        """Add `base_rate`, the direct rate to the base currency."""
        return self.with_rate(
            df, from_currency, lit(BASE_CURRENCY), time_col, "base_rate"
        )

    def with_conversion(
        self, df: DataFrame, from_currency: Column, to_currency: Column, time_col: str
    ) -> DataFrame:
        """Add `base_rate`, `pair_rate` and the conversion `route`: same, direct, via_base or none."""
        with_rates_df = self.with_base_rate(df, from_currency, time_col)
        with_rates_df = self.with_rate(
            with_rates_df, from_currency, to_currency, time_col, "_direct"
        )
        with_rates_df = self.with_rate(
            with_rates_df, lit(BASE_CURRENCY), to_currency, time_col, "_onward"
        )
        direct_rate = col("_direct").cast(CROSS_RATE_TYPE)
        cross_rate = F.round(col("base_rate") * col("_onward"), 6).cast(CROSS_RATE_TYPE)
        route = first_matching_label(
            {
                "same": from_currency == to_currency,
                "direct": direct_rate.isNotNull(),
                "via_base": cross_rate.isNotNull(),
                "none": lit(True),
            }
        )
        pair_rate = coalesce(direct_rate, cross_rate)
        return with_rates_df.select(
            *df.columns, "base_rate", pair_rate.alias("pair_rate"), route.alias("route")
        )

    def register(self, name: str = "exchange_rate") -> None:
        """Register the SQL function `name(from_currency, to_currency, time)`, which returns 1 if there is no quote."""
        segments_df = self._timeline.segments
        segments_df.createOrReplaceTempView(f"{name}_segments")
        segments_df.sparkSession.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(
                source STRING, target STRING, at_time TIMESTAMP_NTZ
            ) RETURNS {RATE_TYPE}
            RETURN coalesce((
                SELECT max(value.rate) FROM {name}_segments
                WHERE from_currency = source AND to_currency = target
                  AND bucket = {self._timeline.bucket_sql("at_time")}
                  AND valid_from <= at_time AND (valid_to IS NULL OR valid_to > at_time)
            ), 1)
            """)
