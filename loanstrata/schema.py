"""Table names and column groups shared by all layers."""

EVENTS = "credit_events"
REGIONS = "region_reference"
LEDGER = "loss_ledger"
INGEST_TYPES = {EVENTS: "FACT", REGIONS: "DIMENSION"}

COHORT_MART = "loan_cohort_metrics"
STATE_MART = "loan_current_state"

EVENT_TYPES = {
    "event_id": "bigint",
    "loan_id": "bigint",
    "customer_id": "bigint",
    "event_time": "timestamp_ntz",
    "region": "string",
    "principal_amount": "double",
    "installment_amount": "double",
    "outstanding_balance": "double",
    "interest_rate": "double",
    "days_past_due": "bigint",
    "term_months": "bigint",
}
EVENT_COLUMNS = tuple(EVENT_TYPES)
OPTIONAL_COLUMNS = ("principal_amount", "installment_amount", "term_months")
REQUIRED_COLUMNS = tuple(name for name in EVENT_COLUMNS if name not in OPTIONAL_COLUMNS)
MEASURES = (
    "principal_amount",
    "installment_amount",
    "outstanding_balance",
    "interest_rate",
    "days_past_due",
    "term_months",
)

REGION_ATTRIBUTES = ("macro_region", "risk_segment")
REGION_COLUMNS = ("region", *REGION_ATTRIBUTES)
COHORT_KEYS = ("cohort_month", *REGION_ATTRIBUTES)

# Lineage metadata added to every row at ingestion. All other columns are payload.
LINEAGE_TYPES = {
    "ingest_timestamp": "timestamp_ntz",
    "ingest_date": "date",
    "source_system": "string",
    "ingest_type": "string",
    "source_file": "string",
}
LINEAGE_COLUMNS = tuple(LINEAGE_TYPES)


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
