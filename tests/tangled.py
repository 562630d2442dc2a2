"""Generate a synthetic, deliberately corrupted extract for fuzz testing.

Each column is sampled from a small set of values to exercise combinations of ties, nulls and boundary values.
"""

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
from pyarrow.parquet import write_table

from loanstrata.schema import EVENT_COLUMNS, EVENT_TYPES, LINEAGE_TYPES, REGION_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_MICROSECOND = timedelta(microseconds=1)
# A closing date, a Monday, and a time in the DST gap of the test time zone.
_BASE_TIMES = (datetime(2025, 7, 1), datetime(2024, 9, 30), datetime(2025, 3, 9, 2, 30))
_BOUNDARY_TIMES = [
    base_time + timedelta(days=days) + micros * _MICROSECOND
    for base_time in _BASE_TIMES
    for days in (0, 45, 90)
    for micros in (-1, 0, 1)
]
_RUN_TIMES = (
    datetime(2024, 9, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 1),
    datetime(2025, 7, 1, 9),
)
_REGIONS = (
    None,
    "",
    "A",
    "NORTH",
    "north ",
    "NORHT",
    "SOUTH",
    "SOUTH-WEST",
    "PEÑA",
    "PENA",
    'a "b",\r\nc',
)
_EVENT_VALUES = {
    "event_id": [None] * 10 + list(range(150)),
    "loan_id": [None] * 3 + [7] * 30 + list(range(-2, 60)),
    "customer_id": [None] * 200 + list(range(100)),
    "event_time": [None, *_BOUNDARY_TIMES, *_BOUNDARY_TIMES],
    "region": _REGIONS,
    "principal_amount": (None, 0.0, 1200.0, 1200.0, 5000.5),
    "installment_amount": (None, 0.0, 1.0, 100.0, 100.0, 7000.0),
    "outstanding_balance": (None, -10.25, 0.0, 0.125, 250.0, 250.0, 999.75, 4000.0),
    "interest_rate": (None, -0.01, 0.0, 0.12, 0.12, 1.0, 1.01),
    "days_past_due": (None, -1, 0, 0, 0, 1, 30, 31, 60, 61, 90, 91),
    "term_months": (None, 0, 1, 12, 12, 360),
}
_LEDGER_TYPES = {
    "entry_id": "bigint",
    "loan_id": "bigint",
    "entry_time": "timestamp_ntz",
    "entry_type": "string",
    "amount": "double",
}
_LEDGER_VALUES = {
    "entry_id": [None] * 5 + list(range(150)),
    "loan_id": (None, 99, *range(15)),
    "entry_time": (None, *_BOUNDARY_TIMES),
    "entry_type": (
        None,
        "recovery",
        " WRITE_OFF",
        *["WRITE_OFF"] * 5,
        *["RECOVERY"] * 12,
    ),
    "amount": (None, -250.0, 0.0, 0.125, 40.0, 250.0, 250.0, 999.75),
}
_PADDING = ("", "", "", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE}")
_MALFORMED_VALUES = (
    "30d",
    "inf",
    "NaN",
    "1e999",
    "10:30",
    "2024-13-01",
    "2025-02-30",
    "12..5",
    "\N{ARABIC-INDIC DIGIT ONE}",
)
_BLANKS = (None, "", " ", "nan", " None ")
_TIME_FORMATS = (
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.%fZ",
    "%Y-%m-%dT%H:%M-05:30",
    "%Y/%m/%d %H:%M",
    "%m/%d/%Y",
)


def write_fuzzed_extract(output_dir: Path, seed: int = 0) -> None:
    """Generate all tables of a fuzzed extract and write them to `output_dir` as Parquet files."""
    rng = Random(seed)

    def write_parquet(
        name: str, column_types: dict[str, str], rows: list[dict]
    ) -> None:
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        )
        write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows)), schema),
            output_dir / f"{name}.parquet",
        )

    def simulate_ingestion(
        payloads: list[dict], run_times: tuple[datetime, ...] = _RUN_TIMES
    ) -> list[dict]:
        rows = [
            payload | _random_lineage(rng, run_times)
            for payload in payloads + payloads[::5]
        ]
        return rows + rows[::7]

    event_types = EVENT_TYPES | LINEAGE_TYPES
    events = simulate_ingestion([_random_event(rng) for _ in range(400)])
    hot_key_event = events[0] | {
        "loan_id": 7,
        "event_time": _BOUNDARY_TIMES[4],
        "days_past_due": 61,
        "region": None,
    }
    write_parquet("credit_events", event_types, events + [hot_key_event] * 250)
    new_events = [
        _random_event(rng) | {"event_id": rng.choice([None, *range(120, 170)])}
        for _ in range(120)
    ]
    write_parquet(
        "incoming_events",
        event_types,
        simulate_ingestion(new_events[:12], (_RUN_TIMES[-1], datetime(2025, 12, 1))),
    )
    write_parquet(
        "quarantined_events",
        event_types,
        simulate_ingestion(
            new_events + [row | {"customer_id": 1} for row in new_events]
        ),
    )

    regions = [_random_region(rng) for _ in range(60)]
    write_parquet(
        "region_reference",
        _string_types(REGION_COLUMNS) | LINEAGE_TYPES,
        simulate_ingestion(regions[:7]),
    )
    raw_regions = [
        {name: _add_random_padding(rng, value) for name, value in row.items()}
        for row in regions
    ]
    raw_regions.append(dict.fromkeys(REGION_COLUMNS, " nan"))
    write_parquet(
        "bronze_regions",
        _string_types([*REGION_COLUMNS, "notes"]) | LINEAGE_TYPES,
        simulate_ingestion(raw_regions),
    )

    raw_events = [
        _to_raw_text_row(rng, _random_event(rng)) | _generate_extra_fields(rng)
        for _ in range(300)
    ]
    raw_events += [
        {name: rng.choice(_BLANKS) for name in EVENT_COLUMNS} for _ in range(5)
    ]
    write_parquet(
        "bronze_events",
        _string_types(raw_events[0]) | LINEAGE_TYPES,
        simulate_ingestion(raw_events),
    )

    file_types = {
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "csv_text": "string",
    }
    write_parquet(
        "landing_event_files", file_types, _generate_event_files(rng, raw_events)
    )
    region_csv = _build_messy_csv(
        rng, {" Region": "region", "Macro/Region": "macro_region"}, raw_regions[:12]
    )
    write_parquet(
        "landing_region_files",
        file_types,
        [{"file_name": "r.csv", "arrived_at": _RUN_TIMES[0], "csv_text": region_csv}],
    )

    entries = [
        {name: rng.choice(values) for name, values in _LEDGER_VALUES.items()}
        for _ in range(120)
    ]
    write_parquet(
        "loss_ledger", _LEDGER_TYPES | LINEAGE_TYPES, simulate_ingestion(entries)
    )


def _string_types(columns) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


def _random_event(rng: Random) -> dict:
    return {name: rng.choice(values) for name, values in _EVENT_VALUES.items()}


def _random_region(rng: Random) -> dict:
    return {
        "region": rng.choice((None, "A", "NORTH", "NORTH", "SOUTH", "PEÑA", "EAST")),
        "macro_region": rng.choice((None, "", "COAST", "HILLS")),
        "risk_segment": rng.choice((None, "LOW", "HIGH")),
    }


def _random_lineage(rng: Random, run_times: tuple[datetime, ...]) -> dict:
    run_time = rng.choice(run_times)
    return dict(
        zip(
            LINEAGE_TYPES,
            (run_time, run_time.date(), "feed", "FACT", rng.choice(("a.csv", "b.csv"))),
            strict=True,
        )
    )


def _add_random_padding(rng: Random, text: str | None) -> str | None:
    return (
        rng.choice(_BLANKS)
        if text is None
        else rng.choice(_PADDING) + text + rng.choice(_PADDING)
    )


def _to_raw_text_row(rng: Random, event: dict) -> dict:
    def format_value(value: object) -> str | None:
        if value is not None and rng.random() < 0.03:
            return rng.choice(_MALFORMED_VALUES)
        if isinstance(value, datetime):
            return value.strftime(rng.choice(_TIME_FORMATS))
        if isinstance(value, float):
            return format(value, rng.choice(("", ",.3f", "e", "+")))
        return (
            format(value, rng.choice(("", "03d"))) if isinstance(value, int) else value
        )

    return {
        name: _add_random_padding(rng, format_value(value))
        for name, value in event.items()
    }


def _generate_extra_fields(rng: Random) -> dict:
    return {
        "branch_code": rng.choice(("007", "012", "HQ")),
        "next_due": rng.choice(["2025-1-31"] * 12 + ["on demand"]),
        "fecha_pago": rng.choice(("2/3/2025", "pending", "pending")),
        "last_contact": rng.choice(("2025-01-31", "never")),
        "auto_debit": rng.choice(("True", " FALSE", None)),
        "comments": rng.choice(
            (None, " nan ", 'said "later",\nthen left', "x" * 5_000)
        ),
        "legacy_ref": None,
        "filler": rng.choice(_BLANKS),
    }


def _build_messy_csv(
    rng: Random, header_to_column: dict[str, str], rows: list[dict]
) -> str:
    """Serialize rows as CSV with the given headers, mixed line endings, blank lines, and missing or extra fields."""
    buffer = io.StringIO()
    records = [[row.get(name) for name in header_to_column.values()] for row in rows]
    ragged_records = [
        rng.choice([record] * 18 + [record[:2], [*record, "surplus"]])
        for record in records
    ]
    for record in [list(header_to_column), *ragged_records]:
        csv.writer(buffer).writerow(record)
        buffer.write(rng.choice(["", "", "", "\n", "\r\n"]))
    return rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]) + buffer.getvalue()


def _generate_event_files(rng: Random, rows: list[dict]) -> list[dict]:
    canonical_headers = {name: name for name in EVENT_COLUMNS}
    header_variants = (
        canonical_headers,
        {
            f" {name.replace('_', ' ').title()}": name
            for name in reversed(EVENT_COLUMNS)
        },
        {"Loan ID": "customer_id"} | canonical_headers | {'Notes, "free"': "comments"},
        {name: name for name in EVENT_COLUMNS[:8]} | {"Int. Rate": "interest_rate"},
    )
    csv_texts = [
        _build_messy_csv(
            rng, header_variants[part % 4], rows[part::8] + rows[part:40:8]
        )
        for part in range(8)
    ]
    csv_texts += [csv_texts[0], csv_texts[1], "", "", ",".join(EVENT_COLUMNS)]
    batch_numbers = (2, 3, 5, 6, 10, 11, 12, 10**17, 3, 4, 13, 14, 20)
    suffixes = {8: "é (copy+1) [x] 50%.csv", 9: ".CSV"}
    return [
        {
            "file_name": f"credit_events_batch_{batch_number}_{suffixes.get(index, '.csv')}",
            "arrived_at": rng.choice(
                (
                    datetime(2025, 6, 30, 12),
                    datetime(2026, 1, 29, 5),
                    datetime(2026, 2, 1),
                )
            ),
            "csv_text": csv_text,
        }
        for index, (batch_number, csv_text) in enumerate(
            zip(batch_numbers, csv_texts, strict=True)
        )
    ]
