"""Validation and aggregation of the loss ledger: loan write-offs and subsequent recoveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from loanstrata.functions.numbers import total
from loanstrata.operators.events import LOAN_KEYS, get_latest_versions

WRITE_OFF, RECOVERY = "WRITE_OFF", "RECOVERY"
LEDGER_SCHEMA = (
    "entry_id bigint, loan_id bigint, entry_time timestamp_ntz, entry_type string, amount double, "
    "ingest_timestamp timestamp_ntz"
)


def _is_valid_entry() -> Column:
    is_complete = isnotnull("loan_id") & isnotnull("entry_time") & isnotnull("amount")
    return is_complete & coalesce(
        col("entry_type").isin(WRITE_OFF, RECOVERY), lit(False)
    )


def _get_latest_entries(ledger: DataFrame) -> DataFrame:
    return get_latest_versions(ledger.where(isnotnull("entry_id")), ["entry_id"])


def get_valid_entries(ledger: DataFrame) -> DataFrame:
    """Return each entry's latest version, if it is a write-off or recovery with a loan ID, time and amount."""
    return _get_latest_entries(ledger).where(_is_valid_entry())


def get_invalid_entries(ledger: DataFrame) -> DataFrame:
    """Return the latest entry versions that fail validation, plus all rows with a null entry ID."""
    return (
        _get_latest_entries(ledger)
        .where(~_is_valid_entry())
        .union(ledger.where(isnull("entry_id")))
    )


def sum_entry_amounts(entry_type: str) -> Column:
    """Sum the amounts for one entry type. Negative amounts are reversals."""
    return total(when(col("entry_type") == entry_type, col("amount")))


def aggregate_write_offs(valid_entries: DataFrame) -> DataFrame:
    """Return the earliest ``written_off_at`` and the ``written_off`` and ``recovered`` totals per written-off loan."""
    loans = valid_entries.groupBy(*LOAN_KEYS).agg(
        F.min(when(col("entry_type") == WRITE_OFF, col("entry_time"))).alias(
            "written_off_at"
        ),
        sum_entry_amounts(WRITE_OFF).alias("written_off"),
        sum_entry_amounts(RECOVERY).alias("recovered"),
    )
    return loans.where(isnotnull("written_off_at"))
