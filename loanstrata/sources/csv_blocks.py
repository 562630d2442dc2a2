"""Read CSV input of any size in blocks of complete records. All CSV readers in this library use this module.

Fields are comma-delimited and records end in LF or CRLF. A field that starts with a double quote may contain commas,
line breaks and doubled quotes. A byte-order mark and empty lines are ignored. A lone CR and an unclosed quote are
treated as literals. Spark's CSV source is unsuitable: in multiline mode it supports only one line ending per file,
and it applies a single header to all files in a scan.
"""

import csv
import re
from collections.abc import Iterator
from io import StringIO
from math import inf
from typing import BinaryIO

BLOCK_BYTES = 1 << 20
_HEADER_BYTES = 1 << 10
# Matches from the start of a record up to the first quote that opens a field and is not closed.
_UP_TO_OPEN_QUOTE = re.compile(
    r'(?:[^"]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+'
)
_LONE_CR = re.compile(r"\r(?!\n)")
# Decoded text never contains surrogates, so these can safely mask a literal CR or quote from the csv module.
_HIDDEN_CR, _HIDDEN_QUOTE = "\udc0d", "\udc22"
_UNMASK_TABLE = str.maketrans({_HIDDEN_CR: "\r", _HIDDEN_QUOTE: '"'})


def read_header(file: BinaryIO) -> list[str]:
    """Return the fields of the first record, or an empty list if the file has no records."""
    return next(
        (block[0] for block in _blocks(file, 0, inf, _HEADER_BYTES) if block), []
    )


def read_records(
    file: BinaryIO, start: int = 0, stop: float = inf
) -> Iterator[list[list[str]]]:
    """Yield blocks of records, skipping the header. ``start`` and ``stop`` are byte offsets of record boundaries."""
    blocks = filter(None, _blocks(file, start, stop, BLOCK_BYTES))
    if start == 0 and (first_block := next(blocks, [])[1:]):
        yield first_block
    yield from blocks


def scan_quotes(
    file: BinaryIO, start: int, stop: int, in_quotes: bool
) -> tuple[int | None, bool]:
    """Track the quote state across the lines that start in a byte range, given the initial state ``in_quotes``.

    Returns the offset of the first record boundary, if any, and whether the lines end inside a quoted field.
    """
    file.seek(max(start - 1, 0))
    if start:
        file.readline()
    while in_quotes and (line := _read_lines(file, stop, 1)):
        in_quotes = _ends_inside_quotes(line, in_quotes)
    first_record_offset = None if in_quotes else file.tell()
    while lines := _read_lines(file, stop, BLOCK_BYTES):
        in_quotes = _ends_inside_quotes(lines, in_quotes)
    return first_record_offset, in_quotes


def _read_lines(file: BinaryIO, stop: float, size: int) -> str:
    """Read and decode about ``size`` bytes of complete lines that start before ``stop``."""
    position = file.tell()
    lines = file.read(max(min(size, stop - position), 0))
    if lines and not lines.endswith(b"\n"):
        lines += file.readline()
    return lines.decode("utf-8" if position else "utf-8-sig", "replace")


def _find_unclosed_quote(text: str) -> int | None:
    end = _UP_TO_OPEN_QUOTE.match(text).end() if '"' in text else len(text)
    return end if end < len(text) else None


def _ends_inside_quotes(lines: str, starts_in_quotes: bool) -> bool:
    return _find_unclosed_quote('"' * starts_in_quotes + lines) is not None


def _read_to_end_of_record(text: str, file: BinaryIO, stop: float) -> str:
    """Append lines to ``text`` until any open quoted field is closed, masking quotes that never close."""
    lines = [text]
    in_quotes = _ends_inside_quotes(text, False)
    while in_quotes and (line := _read_lines(file, stop, 1)):
        lines.append(line)
        in_quotes = _ends_inside_quotes(line, in_quotes)
    text = "".join(lines)
    while in_quotes and (quote_index := _find_unclosed_quote(text)) is not None:
        text = text[:quote_index] + _HIDDEN_QUOTE + text[quote_index + 1 :]
    return text


def _blocks(
    file: BinaryIO, start: int, stop: float, size: int
) -> Iterator[list[list[str]]]:
    csv.field_size_limit(2**31 - 1)
    file.seek(start)
    while text := _read_lines(file, stop, size):
        text = _LONE_CR.sub(_HIDDEN_CR, _read_to_end_of_record(text, file, stop))
        records = filter(None, csv.reader(StringIO(text, newline="\n")))
        if _HIDDEN_CR in text or _HIDDEN_QUOTE in text:
            records = (
                [field.translate(_UNMASK_TABLE) for field in record]
                for record in records
            )
        yield list(records)
