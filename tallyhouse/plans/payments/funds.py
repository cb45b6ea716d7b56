"""Express balance and daily limit checks as legs for `tallyhouse.operators.admission`.

Each account has one bucket (the `pot` column) for its balance and one per day for its daily limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.admission import AdmissionResult

# Daily limit buckets are keyed by epoch day, so this sentinel cannot collide with a real date.
_BALANCE_BUCKET = -(2**31)


def build_balance_leg(
    account_id: Column, delta: Column, slack: Column | None = None
) -> Column:
    """Build a leg against an account's balance. If `slack` is omitted, the balance is not checked."""
    return _build_leg(account_id, lit(_BALANCE_BUCKET), delta, slack)


def build_daily_limit_leg(
    account_id: Column, delta: Column, slack: Column | None = None
) -> Column:
    """Build a leg against an account's remaining daily limit on the request date."""
    return _build_leg(account_id, unix_date(to_date("requested_at")), delta, slack)


def explode_legs(requests: DataFrame, *legs: Column) -> DataFrame:
    """Return one row per request and leg, dropping legs with a null `slack` and a zero `delta`."""
    exploded = requests.select(col("request_id").alias("seq"), inline(array(*legs)))
    return exploded.filter("slack IS NOT NULL OR delta != 0")


def compute_prior_totals(legs: DataFrame) -> DataFrame:
    """Evaluate requests in order and return, for each, the running totals of earlier accepted requests.

    Returns `request_id`, `balance_moved` (net change in the payer's balance) and `allowance_used`
    (daily limit consumed). If a request does not check a bucket, that total is null or the row is absent.
    """
    is_balance_bucket = col("pot") == _BALANCE_BUCKET
    checks = AdmissionResult(legs, ["account_id", "pot"]).checks()
    return checks.groupBy(col("seq").alias("request_id")).agg(
        F.max(when(is_balance_bucket, col("moved"))).alias("balance_moved"),
        F.max(when(~is_balance_bucket, -col("moved"))).alias("allowance_used"),
    )


def _build_leg(
    account_id: Column, bucket: Column, delta: Column, slack: Column | None
) -> Column:
    return struct(
        account_id.alias("account_id"),
        bucket.alias("pot"),
        coalesce(delta.cast(TOTAL_TYPE), lit(0).cast(TOTAL_TYPE)).alias("delta"),
        lit(slack).cast(TOTAL_TYPE).alias("slack"),
    )
