"""Monthly loan state definitions, shared by loss model fitting and scoring.

A state consists of a *grade* and the number of months since the loan last reported. The grade is derived from the
last known days past due, regardless of its age. Months are counted back from the *as-of time*: the latest point for
which portfolio data is available.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    desc,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    when,
)

from loanstrata.functions.dates import month_index
from loanstrata.functions.risk import DEFAULT_AFTER_DAYS, is_repaid
from loanstrata.operators.events import (
    LOAN_KEYS,
    get_event_order_columns,
    drop_lineage_columns,
)
from loanstrata.operators.pick import get_ordering_columns

# "caught_up" means the loan was previously in arrears but no longer is.
PERFORMING_GRADES = ("current", "caught_up", "late")
# Maps each default grade to its exclusive lower bound in days past due.
DEFAULT_GRADES = {
    "31_60": DEFAULT_AFTER_DAYS,
    "61_90": 60,
    "91_120": 90,
    "121_180": 120,
    "over_180": 180,
}
GRADES = (*PERFORMING_GRADES, *DEFAULT_GRADES)
REPAID, WRITTEN_OFF = "repaid", "written_off"


def get_as_of_time(events: DataFrame) -> Column:
    """Return the latest event time as a literal, capping each event's time at its ingest timestamp."""
    latest_time = events.agg(
        F.max(least("event_time", "ingest_timestamp")).cast("string")
    ).first()[0]
    return lit(latest_time).cast("timestamp_ntz")


def months_ago(time_col: Column | str, as_of_time: Column) -> Column:
    """Return the number of whole months from ``time_col`` to ``as_of_time``, or 0 if ``time_col`` is later."""
    is_partial_month = (day(time_col) > day(as_of_time)).cast("int")
    return greatest(
        month_index(as_of_time) - month_index(time_col) - is_partial_month, lit(0)
    )


def build_monthly_reports(events: DataFrame, as_of_time: Column) -> DataFrame:
    """Return the latest event per loan and reported month, with its age in months (``ago``) and its ``grade``.

    A null event time falls back to the ingest timestamp.
    """
    loan_events = drop_lineage_columns(events).where(isnotnull("loan_id"))
    loan_events = loan_events.withColumn(
        "event_time", coalesce("event_time", "ingest_timestamp")
    )
    event_struct = struct(
        *get_ordering_columns(
            loan_events, LOAN_KEYS, get_event_order_columns(loan_events)
        )
    )
    order_cols = get_event_order_columns(loan_events)
    valid_arrears = when(
        col("days_past_due") >= 0, struct(*order_cols, "days_past_due")
    )
    monthly_events = loan_events.groupBy(
        *LOAN_KEYS, months_ago("event_time", as_of_time).alias("ago")
    ).agg(
        F.max(event_struct).alias("last"),
        F.max(valid_arrears).alias("known"),
        F.max("days_past_due").alias("worst"),
    )

    running_window = Window.partitionBy(*LOAN_KEYS).orderBy(desc("ago"))
    arrears = F.max("known").over(running_window)["days_past_due"]
    grade = when(is_repaid(), REPAID)
    for name, threshold_days in reversed(DEFAULT_GRADES.items()):
        grade = grade.when(arrears > threshold_days, name)
    grade = (
        grade.when(arrears > 0, "late")
        .when(F.max("worst").over(running_window) > 0, "caught_up")
        .otherwise("current")
    )
    reports = monthly_events.select(*LOAN_KEYS, "ago", "known", "worst", "last.*")
    return reports.withColumn("grade", grade).drop("known", "worst")


def build_grade_transitions(
    reports: DataFrame, write_offs: DataFrame, as_of_time: Column
) -> DataFrame:
    """Return each report of an open loan with its ``outcome`` and the ``gap`` in months until that outcome.

    The outcome is the next grade, a write-off, or null if the loan has not reported since. Reports in or after
    the write-off month are excluded.
    """
    closures = write_offs.select(
        *LOAN_KEYS,
        "written_off",
        months_ago("written_off_at", as_of_time).alias("closed_ago")
    )
    active_reports = reports.join(closures, "loan_id", "left").where(
        "closed_ago IS NULL OR ago > closed_ago"
    )
    next_report = lead(struct("ago", "grade")).over(
        Window.partitionBy(*LOAN_KEYS).orderBy(desc("ago"))
    )
    transitions = active_reports.withColumns(
        {
            "outcome": coalesce(
                next_report["grade"], when(isnotnull("closed_ago"), WRITTEN_OFF)
            ),
            "gap": col("ago") - coalesce(next_report["ago"], "closed_ago", lit(0)),
        }
    )
    return transitions.where(col("grade") != REPAID)
