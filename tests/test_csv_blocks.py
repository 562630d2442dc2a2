"""Unit tests for the CSV reader. Malformed files are synthetic test data."""

import csv
import io
import tracemalloc
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanstrata.sources import csv_blocks
from loanstrata.sources.csv_blocks import read_header, read_records

_FIELD_STRATEGY = st.text(alphabet='ab ,"\r\n\\#é\0\N{LINE SEPARATOR}', max_size=5)
_RECORDS_STRATEGY = st.lists(
    st.tuples(st.lists(_FIELD_STRATEGY, max_size=4), st.sampled_from(["\n", "\r\n"])),
    max_size=6,
)
_OVERSIZED_FIELD = '""x,\n' * 600_000


def parse_csv(text: str) -> list[list[str]]:
    file = io.BytesIO(text.encode())
    return [
        read_header(file),
        *(record for block in read_records(file) for record in block),
    ]


@given(_RECORDS_STRATEGY, st.integers(1, 40))
def test_records_round_trip_for_any_line_ending_and_block_size(records, block_bytes):
    def serialize_record(record: list[str], line_ending: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n") + line_ending

    with patch.object(csv_blocks, "BLOCK_BYTES", block_bytes):
        actual = parse_csv("".join(serialize_record(*record) for record in records))
    assert actual == ([record for record, _ in records if record] or [[]])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a,b\n5" pipe,1\n6" pipe,2', [["a", "b"], ['5" pipe', "1"], ['6" pipe', "2"]]),
        ('\N{BYTE ORDER MARK}\r\n"a,1",b\r\n\n \n,\n', [["a,1", "b"], [" "], ["", ""]]),
        ("a\nlone\rreturn\r\r\n", [["a"], ["lone\rreturn\r"]]),
        (
            'a,b\n"never closed,1\nnext,2\n',
            [["a", "b"], ['"never closed', "1"], ["next", "2"]],
        ),
        (f'a\n"{_OVERSIZED_FIELD}"\n', [["a"], [_OVERSIZED_FIELD.replace('""', '"')]]),
    ],
    ids=[
        "stray quotes",
        "marks and empty lines",
        "lone returns",
        "an open quote",
        "a huge field",
    ],
)
def test_malformed_csv_is_parsed_without_dropping_records(text, expected):
    assert parse_csv(text) == expected


def test_peak_memory_is_bounded_for_large_file():
    file = io.BytesIO(b"x,y\n" + b'1,"%s\r\n"\n' % (b"z" * 2_000) * 50_000)
    tracemalloc.start()
    record_count = sum(map(len, read_records(file)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record_count == 50_000 and peak_bytes < 16 * csv_blocks.BLOCK_BYTES
