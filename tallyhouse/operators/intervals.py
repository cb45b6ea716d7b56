"""Point-in-time lookups in a table of validity periods.

A period is the half-open interval [`valid_from`, `valid_to`); a null `valid_to` means open-ended.
Periods for the same key may overlap. The one with the latest start takes precedence, and when it
ends, an older period that is still valid applies again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import epoch_micros
from tallyhouse.operators.joins import broadcast_if_small, per_key
from tallyhouse.sources.scratch import materialize

MAX_BUCKETS = 2048
PERIODS_PER_BUCKET = 4


def valid_at(
    periods_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], as_of: Column
) -> DataFrame:
    """Return the `value_cols` in effect for each key at the fixed time `as_of`."""
    valid_df = periods_df.filter(
        _period_contains(col("valid_from"), col("valid_to"), as_of)
    )
    latest_df = per_key(
        valid_df, keys, F.max(struct("valid_from", *value_cols)).alias("latest")
    )
    return latest_df.select(*keys, *(f"latest.{name}" for name in value_cols))


class Timeline:
    """Validity periods split into non-overlapping segments for point-in-time joins with fact rows.

    Segments are bucketed by time, so a lookup is an equi-join on key and bucket that checks a few
    candidates and matches at most one. Fact rows are never duplicated, and are not shuffled as long
    as the segments are small enough to broadcast. Among periods with the same start, the one with
    the greatest `value_cols` takes precedence.
    """

    def __init__(
        self, periods_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
    ):
        self._keys = list(keys)
        periods_df = periods_df.filter(
            _period_contains(*map(col, ("valid_from", "valid_to", "valid_from")))
        )
        period_count, key_count, time_range = periods_df.agg(
            count("*"),
            approx_count_distinct(xxhash64(*keys), rsd=0.2),
            percentile_approx(epoch_micros(col("valid_from")), [0.01, 0.99], 1000),
        ).first()
        self._origin, range_end = time_range or (0, 0)
        self._last_bucket = min(
            period_count // max(key_count, 1) // PERIODS_PER_BUCKET, MAX_BUCKETS
        )
        self._width = (range_end - self._origin) // (self._last_bucket + 1) + 1
        self.segments = broadcast_if_small(
            materialize(self._cut(periods_df, value_cols))
        )

    def attach(
        self,
        facts_df: DataFrame,
        keys: Sequence[Column],
        time_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add a struct of the values in effect for `keys` at `time_col`, or null if there are none."""
        segments_df = self.segments.toDF(
            *(f"_{column}" for column in self.segments.columns)
        )
        join_condition = [
            *(
                fact_key == col(f"_{segment_key}")
                for fact_key, segment_key in zip(keys, self._keys, strict=True)
            ),
            expr(self.bucket_sql(time_col)) == col("_bucket"),
            _period_contains(col("_valid_from"), col("_valid_to"), col(time_col)),
        ]
        return facts_df.join(segments_df, join_condition, "left").select(
            *facts_df.columns, col("_value").alias(output_col)
        )

    def bucket_sql(self, time_expr: str) -> str:
        """Return SQL for a timestamp's bucket. Out-of-range values are clamped to the first or last bucket."""
        micros_sql = (
            f"({time_expr} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND"
        )
        index_sql = f"(({micros_sql}) - ({self._origin})) div {self._width}"
        return f"least(greatest({index_sql}, 0), {self._last_bucket})"

    def _cut(self, periods_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        start_bucket = expr(self.bucket_sql("valid_from"))
        end_bucket = when(
            col("valid_to").isNotNull(), expr(self.bucket_sql("valid_to"))
        )
        exploded_df = periods_df.withColumn(
            "bucket",
            explode(
                sequence(start_bucket, coalesce(end_bucket, lit(self._last_bucket)))
            ),
        )
        # Among periods that span an entire bucket, only the latest can ever apply within it.
        spans_bucket = (col("bucket") > start_bucket) & ~col("bucket").eqNullSafe(
            end_bucket
        )
        period = struct("valid_from", struct(*value_cols).alias("value"), "valid_to")
        candidates = array_append(
            collect_list(when(~spans_bucket, period)), F.max(when(spans_bucket, period))
        )
        buckets_df = exploded_df.groupBy(*self._keys, "bucket").agg(
            sort_array(array_compact(candidates), asc=False).alias("newest_first")
        )
        boundaries = array_union(
            "newest_first.valid_from", array_compact("newest_first.valid_to")
        )
        segments_df = buckets_df.withColumn("edges", sort_array(boundaries)).select(
            "*", posexplode("edges").alias("number", "edge")
        )
        active_periods = F.filter(
            "newest_first",
            lambda p: _period_contains(p["valid_from"], p["valid_to"], col("edge")),
        )
        return segments_df.select(
            *self._keys,
            "bucket",
            col("edge").alias("valid_from"),
            get("edges", col("number") + 1).alias("valid_to"),
            get(active_periods, 0)["value"].alias("value"),
        ).filter(col("value").isNotNull())


def _period_contains(start: Column, end: Column, timestamp: Column) -> Column:
    return (start <= timestamp) & (end.isNull() | (end > timestamp))
