"""Credit-risk definitions as expressions over the event columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

DEFAULT_AFTER_DAYS = 30


def is_in_default(dpd_col: str = "days_past_due") -> Column:
    """Return whether a loan is more than 30 days past due. False if days past due is null."""
    return coalesce(col(dpd_col) > DEFAULT_AFTER_DAYS, lit(False))


def balance_at_risk() -> Column:
    """Return the outstanding balance (possibly null) for a loan in default, otherwise 0."""
    return when(is_in_default(), col("outstanding_balance")).otherwise(0.0)


def is_repaid() -> Column:
    """Return whether the outstanding balance is exactly 0. False if it is null."""
    return col("outstanding_balance").eqNullSafe(0)


def arrears_bucket() -> Column:
    """Map days past due to an aging bucket. Null and negative values map to ``unknown``."""
    days_past_due = col("days_past_due")
    return (
        when(days_past_due > 90, "over_90")
        .when(days_past_due > 60, "61_90")
        .when(days_past_due > 30, "31_60")
        .when(days_past_due > 0, "1_30")
        .when(days_past_due == 0, "current")
        .otherwise("unknown")
    )
